"""End-to-end pipeline: label posts, train, save and reload a model, then score a stream."""

from functools import partial

from pyspark.sql import DataFrame

from postmood.functions.text import fill_missing_text
from postmood.operators.classify import Scorer, classify
from postmood.operators.features import with_stored_terms
from postmood.operators.sampling import IS_TEST, IS_TRAIN, with_split
from postmood.operators.sentiment import make_labelling_step
from postmood.operators.training import fit_logistic
from postmood.session import run_concurrently
from postmood.sources.corpus import read_corpus, stream_corpus, write_corpus
from postmood.sources.folders import FileSystemClient, materialized
from postmood.sources.models import ModelFolder
from postmood.sources.resources import load_classifier, load_lexicon, load_preparer
from postmood.streaming.runner import UNTIL_DRAINED
from postmood.streaming.scoring import store_predictions


def run_end_to_end(
    posts_df: DataFrame, word_lists_dir: str, output_dir: str
) -> DataFrame:
    """Run all stages on raw posts, staging files in ``output_dir``, which must not exist yet.

    Each held-out row is scored twice: by the fitted model from stored tokens, and by the reloaded
    model from raw text. Matching predictions show that training and scoring preprocess text
    consistently and that serialization is lossless. All rows of a post go to the same split.
    """
    spark = posts_df.sparkSession
    if FileSystemClient(spark, output_dir).exists(output_dir):
        raise FileExistsError(f"The chain needs a new folder, and {output_dir} exists.")
    corpus_dir, test_dir, models_dir, scored_dir = (
        f"{output_dir}/{name}" for name in ("corpus", "test-rows", "models", "scored")
    )
    preparer, lexicon = run_concurrently(
        spark,
        [
            partial(loader, spark, word_lists_dir)
            for loader in (load_preparer, load_lexicon)
        ],
    )

    deduped_df = posts_df.distinct().select(
        "post_id", fill_missing_text("content").alias("raw_data")
    )
    labelled_df = deduped_df.transform(
        make_labelling_step(preparer, lexicon, "raw_data")
    )
    write_corpus(labelled_df, corpus_dir)

    corpus_df = read_corpus(spark, corpus_dir, labelled_df.columns).filter(
        "tokens != ''"
    )
    docs_df = with_stored_terms(with_split(corpus_df, key="post_id"))
    train_df = docs_df.filter(IS_TRAIN).select("post_id", "category", "split", "terms")
    with materialized(train_df, "documents") as materialized_df:
        model = fit_logistic(materialized_df)
    ModelFolder(spark, models_dir).save(model)

    # Rows have no unique join key, so include their labels and batch predictions in the files.
    test_df = classify(docs_df.filter(IS_TEST), model).selectExpr(
        *labelled_df.columns,
        "category as lexicon_category",
        "predicted as batch_predicted",
    )
    write_corpus(test_df, test_dir)
    stream_df = stream_corpus(
        spark, test_dir, test_df.columns, spark.sparkContext.defaultParallelism
    )
    scorer = Scorer(preparer, load_classifier(spark, models_dir))
    predictions_df = store_predictions(
        stream_df, scorer, scored_dir, UNTIL_DRAINED
    ).selectExpr(
        "post_id",
        "lexicon_category as category",
        "'test' as split",
        "batch_predicted",
        "predicted as stream_predicted",
    )
    return predictions_df.unionByName(train_df.drop("terms"), allowMissingColumns=True)
