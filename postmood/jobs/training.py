"""Train, tune and retrain the sentiment classifier."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions.text import text_words
from postmood.operators import shards
from postmood.operators.classify import classify, multi_model_predictor
from postmood.operators.features import with_stored_terms
from postmood.operators.metrics import Scores, collect_scores, confusion, measure
from postmood.operators.ordering import number_rows
from postmood.operators.rows import drop_incomplete
from postmood.operators.sampling import (
    FOLDS,
    IS_TEST,
    IS_TRAIN,
    with_content_key,
    with_folds,
    with_split,
)
from postmood.operators.training import (
    DEFAULT_REGULARIZATION,
    Penalty,
    TrainingSet,
    fit_logistic,
)
from postmood.operators.tuning import (
    get_best_candidate_index,
    cross_validate,
    build_param_grid,
)
from postmood.operators.words import TermPreprocessor
from postmood.session import run_concurrently, create_small_df
from postmood.sources.corpus import (
    CORPUS_COLUMNS,
    infer_corpus_columns,
    staged_corpus,
    write_corpus,
)
from postmood.sources.delimited import TSV, Dialect, Paths, to_path_list
from postmood.sources.folders import (
    materialize,
    materialized,
    validate_no_input_overlap,
)
from postmood.sources.lines import located_lines, scan_lines
from postmood.sources.models import ModelFolder

REPORTED_METRICS = ("accuracy", "weighted_precision", "weighted_recall")
INCOMPLETE = "incomplete"


def train_from_files(
    spark: SparkSession,
    corpus_files: Paths,
    test_folder: str,
    model_folder: str,
    regularization: Penalty = DEFAULT_REGULARIZATION,
    dialect: Dialect = TSV,
    quarantine: str | None = None,
) -> DataFrame:
    """Train on 70% of the complete rows, evaluate on the rest, and publish the model.

    The test rows overwrite ``test_folder``, where a scoring stream can pick them up. If a
    ``quarantine`` folder is given, malformed records are written there instead of failing the job.
    Returns each row's ``split`` and ``predicted`` class, with the test metrics as constant columns.
    """
    validate_no_input_overlap(
        spark, test_folder, [*to_path_list(corpus_files), model_folder, quarantine]
    )
    with _split_corpus(spark, corpus_files, dialect, quarantine) as (corpus_df, _):
        return _train(corpus_df, ["row_id"], test_folder, model_folder, regularization)


def train_from_lines(
    spark: SparkSession,
    corpus_files: Paths,
    quarantine: str,
    test_folder: str,
    model_folder: str,
    regularization: Penalty = DEFAULT_REGULARIZATION,
    numbered: bool = False,
) -> DataFrame:
    """Train like ``train_from_files`` on malformed files without ids, validating each line.

    Wrapped lines are repaired, and unrecoverable lines overwrite ``quarantine``. Returns one row
    per data line, keyed by ``file_path`` and ``line_no``, with a ``repaired`` flag and a ``role``:
    quarantined, incomplete, train or test. For ``numbered``, see ``postmood.sources.lines``.
    """
    paths = to_path_list(corpus_files)
    key_cols = ["file_path", "line_no"]
    validate_no_input_overlap(spark, test_folder, [*paths, model_folder, quarantine])
    validate_no_input_overlap(spark, quarantine, [*paths, model_folder, test_folder])
    is_quarantined = F.col("status") == shards.QUARANTINED
    has_nulls = F.greatest(*map(F.isnull, CORPUS_COLUMNS))
    status_cols = {
        "repaired": F.col("status") == shards.REPAIRED,
        "role": F.when(is_quarantined, shards.QUARANTINED).when(has_nulls, INCOMPLETE),
        "line_text": F.when(is_quarantined, F.col("line_text")),
    }
    with ExitStack() as stack:
        lines_df = stack.enter_context(
            located_lines(scan_lines(spark.read, paths, numbered))
        )
        parsed_df = shards.make_line_parser()(lines_df).filter(
            F.col("status") != shards.SKIPPED
        )
        parsed_df = stack.enter_context(
            materialized(parsed_df.withColumns(status_cols), "lines")
        )
        write_corpus(
            parsed_df.filter(is_quarantined).select(*key_cols, "line_text"), quarantine
        )
        counts = parsed_df.agg(
            *map(F.count_if, ("repaired", has_nulls & ~is_quarantined, is_quarantined))
        ).first()
        print("Lines repaired: {}, incomplete: {}, quarantined: {}.".format(*counts))

        valid_df = parsed_df.filter("role is null").select(
            *key_cols, "repaired", *CORPUS_COLUMNS
        )
        corpus_df = with_split(
            with_content_key(valid_df, CORPUS_COLUMNS, key_cols), "content_key"
        )
        corpus_df = stack.enter_context(materialized(corpus_df, "corpus"))
        predictions_df = _train(
            corpus_df,
            [*key_cols, "repaired"],
            test_folder,
            model_folder,
            regularization,
        )
        metrics = predictions_df.select(*REPORTED_METRICS).first().asDict()
        excluded_df = parsed_df.filter("role is not null").select(
            *key_cols, "repaired", "role", "category"
        )
        return predictions_df.withColumnRenamed("split", "role").unionByName(
            _with_metrics(materialize(excluded_df, "unused-lines"), metrics),
            allowMissingColumns=True,
        )


def tune_from_files(
    spark: SparkSession,
    corpus_files: Paths,
    param_grid: Sequence[Penalty] | None = None,
    num_folds: int = FOLDS,
    model_folder: str | None = None,
    dialect: Dialect = TSV,
    quarantine: str | None = None,
) -> DataFrame:
    """Tune regularization by cross-validation on the training set and evaluate on the test set.

    The best candidate is refitted on the full training set, and published if ``model_folder`` is
    given. Returns one row per candidate with its weighted F1 on each fold.
    """
    param_grid = param_grid or build_param_grid()
    with ExitStack() as stack:
        with _split_corpus(spark, corpus_files, dialect, quarantine) as (
            corpus_df,
            split_key,
        ):
            # Every fold scans the documents several times, so split their tokens once up front.
            docs_df = with_stored_terms(
                corpus_df.select(split_key, "category", "split", "tokens")
            )
            docs_df = stack.enter_context(
                materialized(docs_df.drop("tokens"), "documents")
            )
        train_df = docs_df.filter(IS_TRAIN)
        fold_scores = cross_validate(
            with_folds(train_df, num_folds, split_key), param_grid, num_folds
        )
        best_index = get_best_candidate_index(fold_scores)
        print("Chose reg_param {} and elastic_net {}.".format(*param_grid[best_index]))
        model = fit_logistic(train_df, param_grid[best_index])
        metrics = _report(measure(classify(docs_df.filter(IS_TEST), model)))
    if model_folder:
        ModelFolder(spark, model_folder).save(model)

    rows = []
    for i, (params, f1_scores) in enumerate(zip(param_grid, fold_scores, strict=True)):
        test_metrics = [
            value if i == best_index else None for value in metrics.values()
        ]
        rows.append(
            (
                i + 1,
                *params,
                *f1_scores,
                fmean(f1_scores),
                i == best_index,
                *test_metrics,
            )
        )
    fold_columns = ", ".join(
        f"f1_fold_{fold} double" for fold in range(1, num_folds + 1)
    )
    schema = f"""grid_no int, reg_param double, elastic_net double, {fold_columns}, mean_f1 double,
        chosen boolean, test_accuracy double, test_precision double, test_recall double"""
    return create_small_df(spark, rows, schema)


def retrain(
    corpus_df: DataFrame,
    feed_df: DataFrame,
    preprocessor: TermPreprocessor,
    registry: ModelFolder,
) -> DataFrame:
    """Train on the corpus and the earlier half of the feed's files; evaluate on the later half.

    Posts seen in training are excluded from evaluation. The candidate is always saved, but
    published only if its weighted F1 beats the current model's. Returns a single-row summary of
    the promotion decision.
    """
    spark = corpus_df.sparkSession
    preprocess = preprocessor.terms(text_words("raw_data"))
    files_df, file_count = number_rows(
        feed_df.select("file_id").distinct(), ["file_id"]
    )
    cutoff_row = files_df.filter(F.col("row_num") == file_count // 2).first()
    is_train_file = (
        F.col("file_id") <= cutoff_row.file_id if cutoff_row else F.lit(False)
    )

    required_cols = ["raw_data", "category"]
    corpus_df = drop_incomplete(corpus_df, required_cols)
    feed_df = drop_incomplete(feed_df, required_cols)
    train_df = preprocess(
        corpus_df.select(*required_cols).union(
            feed_df.filter(is_train_file).select(*required_cols)
        )
    )
    with (
        materialized(train_df.drop("raw_data"), "documents") as docs_df,
        TrainingSet(docs_df) as training_set,
    ):
        models = {
            "current": registry.current(),
            "candidate": training_set.fit_logistic(),
        }

    holdout_df = preprocess(
        feed_df.filter(~is_train_file).select("post_id", *required_cols)
    )
    predictions_df = holdout_df.transform(multi_model_predictor(models, "model"))
    # Pre-aggregate by post so that heavily duplicated posts do not skew the join.
    confusion_df = confusion(predictions_df, "model", "post_id").join(
        feed_df.filter(is_train_file).select("post_id").distinct(),
        "post_id",
        "left_anti",
    )
    scores = collect_scores(confusion_df, "model")

    holdout_count = scores["current"].row_count
    current_f1, candidate_f1 = (scores[name].weighted_f1 for name in models)
    promoted = holdout_count > 0 and candidate_f1 > current_f1
    model_id = registry.save(models["candidate"], publish=promoted)
    print(
        f"Saved model {model_id}; it {'is now' if promoted else 'is not'} the current one."
    )
    return create_small_df(
        spark,
        [
            (
                training_set.document_count,
                holdout_count,
                current_f1,
                candidate_f1,
                promoted,
            )
        ],
        """train_count bigint, holdout_count bigint, current_f1 double, candidate_f1 double,
        promoted boolean""",
    )


@contextmanager
def _split_corpus(
    spark: SparkSession, corpus_files: Paths, dialect: Dialect, quarantine: str | None
) -> Iterator[tuple[DataFrame, str]]:
    """Yield the staged complete rows with a ``split`` column, and the name of the split key.

    Row positions depend on the file layout, so rows without ids are split by a content key.
    """
    columns = infer_corpus_columns(spark, corpus_files, dialect)
    with staged_corpus(spark, corpus_files, dialect, quarantine, columns) as corpus_df:
        complete_df = drop_incomplete(corpus_df, CORPUS_COLUMNS)
        if "row_id" in columns:
            yield with_split(complete_df), "row_id"
        else:
            with materialized(
                with_content_key(complete_df, columns, ["row_id"]), "keyed"
            ) as keyed_df:
                yield with_split(keyed_df, "content_key"), "content_key"


def _train(
    corpus_df: DataFrame,
    id_cols: Sequence[str],
    test_folder: str,
    model_folder: str,
    regularization: Penalty,
) -> DataFrame:
    """Train on a staged corpus with a ``split``, and materialize predictions keyed by ``id_cols``."""
    spark = corpus_df.sparkSession
    test_df = corpus_df.filter(IS_TEST).drop(
        "split", "content_key", *(set(id_cols) - {"row_id"})
    )
    docs_df = with_stored_terms(
        corpus_df.select(*id_cols, "category", "split", "tokens")
    )
    model, _ = run_concurrently(
        spark,
        [
            partial(fit_logistic, docs_df.filter(IS_TRAIN), regularization),
            partial(write_corpus, test_df, test_folder),
        ],
    )
    predictions_df = classify(docs_df, model).select(
        *id_cols, "category", "split", "predicted"
    )
    predictions_df = materialize(predictions_df, "predictions")
    metrics = _report(measure(predictions_df.filter(IS_TEST)))
    ModelFolder(spark, model_folder).save(model)
    return _with_metrics(predictions_df, metrics)


def _with_metrics(df: DataFrame, metrics: dict[str, float | None]) -> DataFrame:
    return df.withColumns(
        {name: F.lit(value).cast("double") for name, value in metrics.items()}
    )


def _report(scores: Scores) -> dict[str, float | None]:
    metrics = {name: getattr(scores, name) for name in REPORTED_METRICS}
    summary = ", ".join(f"{name} {value}" for name, value in metrics.items())
    print(f"On {scores.row_count} held-out rows: {summary}")
    return metrics
