"""Tests for classifier training, tuning, persistence and evaluation."""

import math
import threading
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Observation
from pyspark.sql import functions as F

from postmood.jobs.training import retrain, train_from_files
from postmood.operators.classify import LinearModel, classify
from postmood.operators.metrics import measure
from postmood.operators.sampling import IS_TEST, IS_TRAIN, with_folds, with_split
from postmood.operators.training import (
    Penalty,
    TrainingSet,
    fit_logistic,
    fit_naive_bayes,
    get_max_concurrent_fits,
)
from postmood.operators.tuning import (
    get_best_candidate_index,
    predict_out_of_fold,
    build_param_grid,
)
from postmood.plans import training, vocabulary_sql
from postmood.session import create_small_df
from postmood.sources.corpus import read_corpus, write_corpus
from postmood.sources.mllib import export_current_model, load_mllib_model
from postmood.sources.models import ModelFolder, TableModelRegistry
from postmood.sources.tables import read_documents, read_table
from tests import odd_tables
from tests.support import assert_same_rows, run_sql, collect_tuples

CATEGORY_BY_ID = {
    row[0]: row[-1] for row in odd_tables.TABLES["labelled_posts"] if None not in row
}


def assert_beats_majority_baseline(pairs):
    label_counts = Counter(label for label, _ in pairs)
    accuracy = fmean(label == prediction for label, prediction in pairs)
    assert accuracy >= max(label_counts.values()) / len(pairs) + 0.05


class Objective:
    """Regularized log loss on a dense matrix, with a slow but simple proximal gradient solver."""

    def __init__(self, data_dir, penalty):
        tfidf_rows = collect_tuples(run_sql(data_dir, vocabulary_sql.TFIDF_FEATURES))
        self.terms = {term: index for _, term, index, *_ in tfidf_rows}
        self.classes = sorted(set(CATEGORY_BY_ID.values()))
        row_index_by_id = {row_id: n for n, row_id in enumerate(CATEGORY_BY_ID)}
        features = np.zeros((len(row_index_by_id), len(self.terms)))
        for row_id, _, index, _, tfidf in tfidf_rows:
            features[row_index_by_id[row_id], index] = tfidf
        self.mean = features.mean(axis=0)
        self.spread = features.std(axis=0, ddof=1)
        self.scaled = (features - self.mean) / self.spread
        self.truth = np.array(list(CATEGORY_BY_ID.values()))[:, None] == np.array(
            self.classes
        )
        self.absolute = penalty.reg_param * penalty.elastic_net
        self.squared = penalty.reg_param - self.absolute

    def probabilities(self, weights, intercepts):
        margins = self.scaled @ weights + intercepts
        exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
        return exp_margins / exp_margins.sum(axis=1, keepdims=True)

    def value(self, weights, intercepts):
        loss = -np.log(self.probabilities(weights, intercepts)[self.truth]).mean()
        return (
            loss
            + self.absolute * abs(weights).sum()
            + self.squared * (weights**2).sum() / 2
        )

    def at(self, weight_rows):
        weights = np.zeros((len(self.terms) + 1, len(self.classes)))
        for category, term, weight in weight_rows:
            weights[self.terms[term] if term else -1, self.classes.index(category)] = (
                weight
            )
        weights, intercepts = weights[:-1], weights[-1]
        return self.value(
            weights * self.spread[:, None], intercepts + self.mean @ weights
        )

    def minimum(self):
        weights = np.zeros((len(self.terms), len(self.classes)))
        intercepts = 0.0
        step = 2 * len(self.scaled) / np.linalg.norm(self.scaled, 2) ** 2
        for _ in range(4000):
            errors = (self.probabilities(weights, intercepts) - self.truth) / len(
                self.scaled
            )
            intercepts = intercepts - errors.sum(axis=0)
            updated = weights - step * (self.scaled.T @ errors + self.squared * weights)
            weights = np.sign(updated) * np.maximum(
                abs(updated) - step * self.absolute, 0
            )
        return self.value(weights, intercepts)


@pytest.mark.parametrize(
    ("query", "penalty", "zero_share"),
    [
        (training.fit_classifier, Penalty(0.01, 0.0), 0.0),
        (training.fit_sparse_classifier, Penalty(0.01, 0.5), 0.5),
    ],
)
def test_weights_minimize_the_objective(spark, odd_dir, query, penalty, zero_share):
    objective = Objective(odd_dir, penalty)
    rows = collect_tuples(query(spark, odd_dir))
    assert len(rows) == len(objective.classes) * (len(objective.terms) + 1)
    assert objective.at(rows) == pytest.approx(objective.minimum(), rel=0.005)
    assert fmean(weight == 0 for *_, weight in rows) >= zero_share


@pytest.mark.parametrize("fit", [fit_logistic, fit_naive_bayes])
@pytest.mark.parametrize(
    "rows",
    [[(["a"], "B"), (["a", "b"], "B")] * 5, [([], "A"), (["x"], "B"), ([], "B")]],
    ids=["one class", "no vocabulary"],
)
def test_predicts_majority_class_for_degenerate_corpus(spark, fit, rows):
    documents = create_small_df(spark, rows, "terms array<string>, category string")
    model = fit(documents)
    assert all(
        math.isfinite(weight) for *_, weight in collect_tuples(model.weight_table())
    )
    assert {row.predicted for row in classify(documents, model).collect()} == {"B"}


def test_binary_fit_succeeds_after_session_uses_observation(spark):
    # Once a session has observed a query, Spark 4.1 cannot serialize a newly fitted binary
    # MLlib model for its tasks.
    rows = [(["a"], "A"), (["b"], "B")] * 9
    documents = create_small_df(
        spark, rows, "terms array<string>, category string"
    ).repartition(2)
    documents.observe(Observation(), F.count("*")).collect()
    assert measure(classify(documents, fit_logistic(documents))).accuracy == 1


@pytest.mark.parametrize("fit", [fit_logistic, fit_naive_bayes])
def test_fit_supports_high_cardinality_labels(spark, fit):
    rows = [([f"w{n}"], f"c{n}") for n in range(300)] * 5
    documents = create_small_df(spark, rows, "terms array<string>, category string")
    predictions = classify(documents, fit(documents))
    assert predictions.filter(
        "predicted = category and probability > 0"
    ).count() == len(rows)


def test_empty_corpus_raises_value_error(spark):
    with pytest.raises(ValueError, match="no documents"):
        fit_logistic(create_small_df(spark, [], "terms array<string>, category string"))


def test_metrics_match_mllib(spark):
    pairs = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (2.0, 0.0), (1.0, 3.0)]
    predictions = create_small_df(spark, pairs, "category double, predicted double")
    evaluator = MulticlassClassificationEvaluator(
        labelCol="category", predictionCol="predicted"
    )
    metric_names = "accuracy", "weightedPrecision", "weightedRecall", "f1"
    expected = [
        evaluator.setMetricName(name).evaluate(predictions) for name in metric_names
    ]
    assert list(measure(predictions)) == pytest.approx([len(pairs), *expected])


def test_training_ignores_test_rows_and_saves_evaluated_model(spark, odd_dir, tmp_path):
    corpus = read_table(spark, odd_dir, "labelled_posts")
    corrupted_corpus = with_split(corpus).withColumn(
        "category",
        F.expr(f"if({IS_TEST} and category is not null, 'Spoiled', category)"),
    )
    results = []
    for input_df in (corrupted_corpus.drop("split"), corpus):
        write_corpus(input_df, f"{tmp_path}/corpus")
        folders = (f"{tmp_path}/{name}" for name in ("corpus", "test", "models"))
        results.append(train_from_files(spark, *folders).select("row_id", "predicted"))
    assert_same_rows(*results)

    documents = with_split(read_documents(spark, odd_dir))
    reloaded = ModelFolder(spark, f"{tmp_path}/models").current()
    assert_same_rows(
        classify(documents, reloaded).select("row_id", "predicted"), results[1]
    )
    test_df = corpus.join(documents.filter(IS_TEST), "row_id", "left_semi")
    assert_same_rows(read_corpus(spark, f"{tmp_path}/test"), test_df)


def test_held_out_accuracy(spark, sample_dir):
    rows = training.train_and_evaluate(spark, sample_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], training.train_test_split(spark, sample_dir)
    )
    pairs = [(row.category, row.predicted) for row in rows if row.split == "test"]
    assert_beats_majority_baseline(pairs)
    [(accuracy, _, recall)] = {row[4:] for row in rows}
    assert (
        accuracy
        == recall
        == pytest.approx(fmean(label == prediction for label, prediction in pairs))
    )


def test_tuning_selects_best_mean_f1_and_tests_only_that_candidate(spark, odd_dir):
    rows = sorted(training.tune_and_evaluate(spark, odd_dir).collect())
    assert [row[:3] for row in rows] == [
        (n, *params) for n, params in enumerate(build_param_grid(), 1)
    ]
    assert all(row.mean_f1 == pytest.approx(fmean(row[3:6])) for row in rows)
    best = max(rows, key=lambda row: row.mean_f1)
    assert [row for row in rows if row.chosen or row.test_accuracy is not None] == [
        best
    ]

    documents = with_folds(with_split(read_documents(spark, odd_dir)))
    train_df = documents.filter(IS_TRAIN)
    penalty = Penalty(best.reg_param, best.elastic_net)
    fold_predictions = classify(
        train_df.filter("fold = 2"), fit_logistic(train_df.filter("fold != 2"), penalty)
    )
    assert best.f1_fold_2 == pytest.approx(measure(fold_predictions).weighted_f1)
    test_predictions = classify(
        documents.filter(IS_TEST), fit_logistic(train_df, penalty)
    )
    assert best.test_accuracy == pytest.approx(measure(test_predictions).accuracy)


def test_grid_fit_on_large_corpus_shares_passes_without_increasing_loss(
    spark, odd_dir, monkeypatch
):
    scheduler = spark._jsc.sc().dagScheduler()
    grid = build_param_grid()
    documents = read_documents(spark, odd_dir)
    monkeypatch.setattr(
        "postmood.operators.training.MIN_DOCUMENTS_PER_TASK", len(CATEGORY_BY_ID) // 2
    )
    with TrainingSet(documents) as training_set:
        jobs_at_start = scheduler.numTotalJobs()
        separate_models = training_set.fit_logistic_grid(grid)
        monkeypatch.setattr(
            "postmood.operators.training.MIN_DOCUMENTS_TO_SHARE_PASSES", 1
        )
        jobs_after_separate = scheduler.numTotalJobs()
        shared_pass_models = training_set.fit_logistic_grid(grid)
        assert (
            scheduler.numTotalJobs() - jobs_after_separate
            < (jobs_after_separate - jobs_at_start) / 2
        )
    for penalty, *models in zip(grid, separate_models, shared_pass_models, strict=True):
        objective = Objective(odd_dir, penalty)
        expected, actual = (
            sorted(collect_tuples(model.weight_table())) for model in models
        )
        # MLlib may stop a little short of the minimum, so only a worse objective is an error.
        assert objective.at(actual) <= objective.at(expected) * (1 + 1e-6)
        assert [row[:2] for row in actual] == [row[:2] for row in expected]
        assert any(row[2] == 0 for row in actual) == (penalty.elastic_net > 0)


@pytest.mark.parametrize(
    "rows",
    [
        [(["a"], "B"), (["a", "b"], "B")] * 5,
        [(["every"] + ["a"] * 1001, "A"), (["every", "b"], "B"), (["every"], "B")] * 9,
        [([], "A"), (["rare"], "A")] + [(["b"], "B"), ([], "A")] * 20,
        [(["every"], "A"), (["every"], "A"), (["every"], "B")] * 5,
    ],
    ids=["one class", "long texts", "empty texts", "only a constant term"],
)
def test_shared_passes_match_single_fit_on_edge_cases(spark, monkeypatch, rows):
    monkeypatch.setattr("postmood.operators.training.MIN_DOCUMENTS_TO_SHARE_PASSES", 1)
    documents = create_small_df(spark, rows, "terms array<string>, category string")
    grid = build_param_grid([0.1], [0.5, 0.0])
    with TrainingSet(documents) as training_set:
        models = (
            training_set.fit_logistic(grid[0]),
            training_set.fit_logistic_grid(grid)[0],
        )
    expected, actual = (
        {row[:2]: row[2] for row in collect_tuples(model.weight_table())}
        for model in models
    )
    assert actual == pytest.approx(expected, rel=1e-3, abs=1e-6)


def test_grid_fits_run_concurrently_when_corpus_saturates_all_cores(spark, monkeypatch):
    monkeypatch.setattr("postmood.operators.training.MIN_DOCUMENTS_PER_TASK", 1)
    cores = spark.sparkContext.defaultParallelism
    grid = build_param_grid([0.1, 0.2, 0.3, 0.4], [0.0])
    rows = [
        ([f"word{n % 3}", f"other{n % 4}"], f"class{n % 3}") for n in range(24 * cores)
    ]
    documents = create_small_df(spark, rows, "terms array<string>, category string")
    original_fit = LogisticRegression.fit
    barrier = threading.Barrier(len(grid))
    partition_counts = []

    def fit_after_barrier(estimator, train_df):
        barrier.wait(timeout=20)
        partition_counts.append(train_df.rdd.getNumPartitions())
        return original_fit(estimator, train_df)

    with TrainingSet(documents) as training_set:
        single_model = training_set.fit_logistic(grid[1])
        monkeypatch.setattr(LogisticRegression, "fit", fit_after_barrier)
        grid_model = training_set.fit_logistic_grid(grid)[1]
    assert partition_counts == [math.ceil(cores / 2)] * len(grid)
    expected, actual = (
        {row[:2]: row[2] for row in collect_tuples(model.weight_table())}
        for model in (single_model, grid_model)
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_concurrent_fits_are_limited_by_storage_memory(spark, monkeypatch):
    monkeypatch.setattr("postmood.operators.training.storage_bytes", lambda _: 10**9)
    assert [
        get_max_concurrent_fits(spark, count, 9 * count) for count in (10**6, 10**8)
    ] == [6, 1]


def test_best_candidate_tie_breaks_on_lowest_index():
    assert get_best_candidate_index([[0.1, 0.2], [0.5, 0.25], [0.25, 0.5]]) == 1


def test_cross_validated_predictions(spark, odd_dir):
    rows = training.cross_validated_predictions(spark, odd_dir).collect()
    assert_same_rows([row[:2] for row in rows], CATEGORY_BY_ID.items())
    assert_beats_majority_baseline([(row.category, row.predicted) for row in rows])
    assert all(
        row.predicted == row.category for row in rows if row.label_probability > 0.5
    )
    assert [row.label_probability for row in rows if row.category == "neutral "] == [0]


def test_l1_regularization_produces_sparser_models(spark, sample_dir):
    rows = {
        row[:2]: row
        for row in training.regularization_sweep(spark, sample_dir).collect()
    }
    assert set(rows) == {(0, 0), *build_param_grid()}
    for reg_param in (0.01, 0.1):
        assert rows[reg_param, 1].used_terms < rows[reg_param, 0].used_terms
    assert rows[0, 0].train_accuracy == max(row.train_accuracy for row in rows.values())
    test_rows = training.train_test_split(spark, sample_dir).filter(IS_TEST).collect()
    baseline_accuracy = max(Counter(row.category for row in test_rows).values()) / len(
        test_rows
    )
    assert all(
        rows[0.01, l1_ratio].test_accuracy >= baseline_accuracy + 0.05
        for l1_ratio in (0, 0.5, 1)
    )


def test_every_classifier_beats_majority_baseline(spark, sample_dir):
    comparison = training.compare_classifiers(spark, sample_dir)
    rows = {row.model_name: row for row in comparison.collect()}
    [counts] = {(row.train_count, row.test_count) for row in rows.values()}
    assert sum(counts) == read_documents(spark, sample_dir).count()
    for name in ("naive_bayes", "logistic", "linear_svm"):
        assert rows[name].accuracy >= rows["majority"].accuracy + 0.05


def test_streaming_predictions_match_batch_predictions(spark, sample_dir):
    rows = training.label_train_score(spark, sample_dir).collect()
    train, test = (
        [row for row in rows if row.split == name] for name in ("train", "test")
    )
    assert not {row.post_id for row in train} & {row.post_id for row in test}
    assert all(
        row.batch_predicted is None and row.stream_predicted is None for row in train
    )
    assert all(row.batch_predicted == row.stream_predicted for row in test)
    assert_beats_majority_baseline(
        [(row.category, row.stream_predicted) for row in test]
    )


def test_retrained_model_generalizes_to_later_files(spark, sample_dir):
    result = training.retrain_with_feed(spark, sample_dir).first()
    assert result.candidate_f1 >= 0.7
    assert result.promoted == (result.candidate_f1 > result.current_f1)


def test_candidate_is_not_promoted_without_f1_improvement(
    spark, odd_dir, preparer, tmp_path
):
    tables = [
        read_table(spark, odd_dir, name) for name in ("labelled_posts", "feed_posts")
    ]
    registry = ModelFolder(spark, str(tmp_path))
    registry.save(TableModelRegistry(spark, odd_dir).current())
    first = retrain(*tables, preparer, registry).first()
    assert registry.current_id() == (1 if first.promoted else 0)

    registry.save(registry.load(1))
    second = retrain(*tables, preparer, registry).first()
    assert (
        second.candidate_f1 == pytest.approx(second.current_f1) and not second.promoted
    )
    assert (registry.saved_ids(), registry.current_id()) == ([0, 1, 2, 3], 2)

    valid_rows = [
        row for row in odd_tables.TABLES["feed_posts"] if None not in (row[5], row[8])
    ]
    train_rows = [row for row in valid_rows if row[1] <= 10_000]
    train_ids = {row[3] for row in train_rows} - {None}
    corpus_count = sum(
        None not in (row[1], row[4]) for row in odd_tables.TABLES["labelled_posts"]
    )
    assert first.train_count == corpus_count + len(train_rows)
    later_rows = [row for row in valid_rows if row[1] > 10_000]
    assert first.holdout_count == sum(row[3] not in train_ids for row in later_rows)


@pytest.mark.parametrize(
    "classes", [["Neutral", "Negative"], ["Neutral", "Negative", "Positive"]]
)
def test_imported_mllib_model_matches_pipeline_probabilities(
    spark, odd_dir, tmp_path, classes
):
    documents = read_documents(spark, odd_dir).filter(F.col("category").isin(classes))
    stages = [
        CountVectorizer(inputCol="terms", outputCol="counts"),
        IDF(inputCol="counts", outputCol="features"),
        StringIndexer(inputCol="category", outputCol="label"),
        LogisticRegression(maxIter=5),
    ]
    Pipeline(stages=stages).fit(documents).save(f"{tmp_path}/model")
    pipeline_model = PipelineModel.load(f"{tmp_path}/model")
    expected = pipeline_model.transform(documents).select(
        "row_id",
        F.lit(classes)[F.col("prediction").cast("int")],
        F.array_max(vector_to_array(F.col("probability"))),
    )
    actual = classify(documents, load_mllib_model(spark, f"{tmp_path}/model"))
    assert_same_rows(actual.select("row_id", "predicted", "probability"), expected)


def test_export_overwrites_previous_export_and_round_trips(spark, odd_dir, tmp_path):
    table_registry = TableModelRegistry(spark, odd_dir)
    folder_registry = ModelFolder(spark, f"{tmp_path}/models")
    for model in (LinearModel.constant(spark, "Neutral"), table_registry.current()):
        folder_registry.save(model)
        export_current_model(spark, f"{tmp_path}/models", f"{tmp_path}/export")
        imported = load_mllib_model(spark, f"{tmp_path}/export")
        assert (imported.classes, imported.intercepts) == (
            model.classes,
            model.intercepts,
        )
    assert_same_rows(imported.terms, model.terms)


def test_folds_with_shared_term_counts_match_independent_fit(spark):
    # Each "only" term occurs in a single fold, so it is in the vocabulary unless that fold is
    # held out.
    rows = [
        (
            n,
            fold,
            [f"only{fold}", f"word{n % 3}", "every", "every"],
            f"class{n % 3 % 2}",
        )
        for fold in (1, 2)
        for n in range(fold * 100, fold * 100 + 18)
    ]
    documents = create_small_df(
        spark, rows, "id int, fold int, terms array<string>, category string"
    )
    expected = classify(
        documents.filter("fold = 1"), fit_logistic(documents.filter("fold = 2"))
    )
    actual = predict_out_of_fold(documents, 2).filter("fold = 1")
    assert_same_rows(
        *[df.selectExpr("id", "posexplode(margins)") for df in (actual, expected)]
    )
