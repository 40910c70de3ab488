"""Batch inference and evaluation queries for the saved models."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmood.functions.arrays import evaluate_once
from postmood.functions.text import text_words
from postmood.functions.valence import CATEGORIES, NEUTRAL
from postmood.jobs.rescoring import StoredPredictions
from postmood.operators.classify import Classifier, multi_model_predictor
from postmood.operators.metrics import class_scores, confusion, weighted_scores
from postmood.operators.rows import newest_copies, top_per_group
from postmood.session import run_concurrently
from postmood.sources.folders import scratch_folder
from postmood.sources.mllib import export_current_model
from postmood.sources.models import TableModelRegistry
from postmood.sources.resources import (
    load_lexicon,
    load_predictor,
    load_preparer,
    load_scorer,
    load_word_classifier,
    read_replacements,
)
from postmood.sources.tables import read_table, read_texts

TERMS_PER_EXPLANATION = 3
ERRORS_PER_CATEGORY = 100
CALIBRATION_BINS = 10


def predict_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the class and class probabilities of each raw post with the current model."""
    classifier = load_word_classifier(spark, data_dir, data_dir)
    margins = F.col("margins")
    model = classifier.model
    probabilities = [
        model.probability(margins, model.of_class(margins, F.lit(name))).alias(
            f"p_{name.lower()}"
        )
        for name in CATEGORIES
    ]
    return (
        read_texts(spark, data_dir, "raw_posts")
        .transform(classifier.classify(text_words("content")))
        .select("post_id", "predicted", *probabilities)
    )


def export_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current model as an MLlib pipeline, then reload it and classify the feed."""
    model_dir = scratch_folder(spark, "mllib-model")
    export = partial(export_current_model, spark, data_dir, model_dir)
    preparer, _ = run_concurrently(
        spark, [partial(load_preparer, spark, data_dir), export]
    )
    prepare = preparer.terms(text_words("raw_data"), "words")
    pipeline = PipelineModel.load(model_dir)
    classes = pipeline.stages[-1].getLabels()
    probabilities = vector_to_array(F.col("probability"))
    return pipeline.transform(
        prepare(read_texts(spark, data_dir, "feed_posts"))
    ).select(
        "row_id",
        "predicted",
        *[
            probabilities[classes.index(name)].alias(f"p_{name.lower()}")
            for name in CATEGORIES
        ],
    )


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 per model on the labelled feed."""
    metrics = weighted_scores(_compute_confusion_by_model(spark, data_dir), "model_id")
    return (
        read_table(spark, data_dir, "saved_models")
        .select("model_id")
        .join(metrics, "model_id", "left")
        .fillna(0, ["row_count"])
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and class; weighted averages hide rare classes."""
    metrics = class_scores(_compute_confusion_by_model(spark, data_dir), "model_id")
    return metrics.drop("correct_count")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's confusion matrix on the labelled feed."""
    scored = load_predictor(spark, data_dir, data_dir)(
        _read_labelled_feed(spark, data_dir)
    )
    category_total = F.sum("row_count").over(Window.partitionBy("category"))
    return confusion(scored).withColumn(
        "category_share", F.col("row_count") / category_total
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current model's predicted probability with its accuracy in ten bins per class."""
    scored = load_predictor(spark, data_dir, data_dir)(
        _read_labelled_feed(spark, data_dir)
    )
    bin_no = F.least(
        F.floor(F.col("probability") * CALIBRATION_BINS), F.lit(CALIBRATION_BINS - 1)
    )
    return scored.groupBy("predicted", bin_no.cast("int").alias("bin_no")).agg(
        F.count("*").alias("row_count"),
        F.avg("probability").alias("mean_probability"),
        _fraction_where(F.col("category") == F.col("predicted")).alias("accuracy"),
    )


def model_lexicon_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-topic agreement and Cohen's kappa between the current model and the lexicon."""
    loaders = (
        partial(load_lexicon, spark, data_dir),
        partial(load_word_classifier, spark, data_dir, data_dir),
    )
    lexicon, classifier = run_concurrently(spark, loaders)
    category = F.col("category")
    predicted = F.col("predicted")
    agreement = _fraction_where(category == predicted)
    chance_agreement = sum(
        _fraction_where(category == name) * _fraction_where(predicted == name)
        for name in CATEGORIES
    )
    is_opposite = (
        (category != predicted) & (category != NEUTRAL) & (predicted != NEUTRAL)
    )
    return (
        newest_copies(read_table(spark, data_dir, "raw_posts"))
        .select("topic", evaluate_once(text_words("content")).alias("words"))
        .transform(lexicon.score(F.col("words")))
        .transform(classifier.classify(F.col("words")))
        .groupBy("topic")
        .agg(
            F.count("*").alias("post_count"),
            agreement.alias("agreement"),
            F.count_if(is_opposite).alias("opposite_count"),
            F.try_divide(agreement - chance_agreement, 1 - chance_agreement).alias(
                "kappa"
            ),
        )
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's top three terms by positive contribution to its predicted class."""
    scorer = load_scorer(spark, data_dir, data_dir)

    def build_sort_key(feature: Column) -> Column:
        contribution = scorer.model.of_class(
            feature["contributions"], F.col("predicted")
        )
        return F.struct((-contribution).alias("against"), feature["term"].alias("term"))

    contributors = F.filter(
        F.transform("features", build_sort_key), lambda key: key["against"] < 0
    )
    top_terms = F.slice(F.sort_array(contributors), 1, TERMS_PER_EXPLANATION)
    return (
        scorer(read_texts(spark, data_dir, "feed_posts"))
        .transform(scorer.classifier.features(F.col("terms")))
        .select(
            "row_id", "predicted", F.posexplode(top_terms).alias("position", "reason")
        )
        .selectExpr(
            "row_id",
            "position + 1 as place",
            "predicted",
            "reason.term",
            "-reason.against as contribution",
        )
    )


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's top 100 misclassified feed rows per label, by margin gap."""
    classifier = load_word_classifier(spark, data_dir, data_dir)
    category = F.col("category")
    margins = F.col("margins")
    true_class_margin = classifier.model.of_class(margins, category)
    errors = (
        read_texts(spark, data_dir, "feed_posts")
        .filter(category.isin(*CATEGORIES))
        .transform(classifier.classify(text_words("raw_data")))
        .filter(category != F.col("predicted"))
        .withColumn("margin_gap", F.array_max(margins) - true_class_margin)
    )
    order_by = F.round("margin_gap", 6).desc(), "row_id"
    return top_per_group(errors, ["category"], order_by, ERRORS_PER_CATEGORY).select(
        "category", "place", "row_id", "predicted", "margin_gap", "raw_data"
    )


def rescore_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the previous model's predictions for the feed, then backfill with the current model."""
    registry = TableModelRegistry(spark, data_dir)
    latest_ids = sorted(registry.published())[-2:]
    loaders = [partial(Classifier, registry.load(model_id)) for model_id in latest_ids]
    preparer, *classifiers = run_concurrently(
        spark, [partial(load_preparer, spark, data_dir), *loaders]
    )
    feed = preparer.terms(text_words("raw_data"))(
        read_texts(spark, data_dir, "feed_posts")
    )

    table = StoredPredictions(spark, scratch_folder(spark, "predictions"))
    table.store(feed, latest_ids[0], classifiers[0])
    table.rescore(latest_ids[-1], classifiers[-1])
    return table.read()


def _read_labelled_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_texts(spark, data_dir, "feed_posts").filter("category is not null")


def _compute_confusion_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = TableModelRegistry(spark, data_dir)
    models = {model_id: registry.load(model_id) for model_id in registry.published()}
    predict = multi_model_predictor(
        models, "model_id", read_replacements(spark, data_dir)
    )
    scored = predict(
        _read_labelled_feed(spark, data_dir).withColumn("terms", text_words("raw_data"))
    )
    return confusion(
        scored.withColumn("model_id", F.col("model_id").cast("bigint")), "model_id"
    )


def _fraction_where(condition: Column) -> Column:
    return F.count_if(condition) / F.count("*")
