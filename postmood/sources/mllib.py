"""Convert TF-IDF logistic regression models to and from saved MLlib pipelines."""

import uuid

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    IDFModel,
    IndexToString,
    StringIndexerModel,
)
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.wrapper import JavaModel, JavaWrapper
from pyspark.sql import SparkSession

from postmood.operators.classify import LinearModel
from postmood.sources.folders import replacing, validate_no_input_overlap
from postmood.sources.models import open_model_registry


def load_mllib_model(spark: SparkSession, path: str) -> LinearModel:
    """Load an MLlib pipeline with count vectorizer, IDF, logistic regression and label stages."""
    stages = {type(stage): stage for stage in PipelineModel.load(path).stages}
    label_type = StringIndexerModel if StringIndexerModel in stages else IndexToString
    required_types = (
        label_type,
        CountVectorizerModel,
        IDFModel,
        LogisticRegressionModel,
    )
    if missing := [cls.__name__ for cls in required_types if cls not in stages]:
        raise ValueError(
            f"The model in {path} has no stage of type {', '.join(missing)}."
        )
    label_stage, vectorizer, idf_model, lr_model = (
        stages[cls] for cls in required_types
    )
    classes = (
        label_stage.labels
        if label_type is StringIndexerModel
        else label_stage.getLabels()
    )

    intercepts = lr_model.interceptVector.toArray()
    weights = lr_model.coefficientMatrix.toArray()
    if len(intercepts) < len(classes):
        # A binary model stores only the second class's margin over the first.
        intercepts = np.insert(intercepts, 0, 0.0)
        weights = np.insert(weights, 0, 0.0, axis=0)
    return LinearModel.from_arrays(
        spark,
        classes,
        intercepts,
        vectorizer.vocabulary,
        idf_model.idf.toArray(),
        weights,
    )


def export_current_model(spark: SparkSession, models: str, output_dir: str) -> None:
    """Save the current model as an MLlib pipeline. ``output_dir`` must be new or a prior export."""
    validate_no_input_overlap(spark, output_dir, [models])
    pipeline = to_mllib_model(open_model_registry(spark, models).current())
    with replacing(spark, output_dir):
        pipeline.write().overwrite().save(output_dir)


def to_mllib_model(model: LinearModel) -> PipelineModel:
    """Convert a model to an equivalent MLlib pipeline without refitting.

    The pipeline reads preprocessed terms from ``words`` and adds ``probability`` and the
    ``predicted`` class.
    """
    jvm = model.terms.sparkSession._jvm
    num_classes = len(model.classes)
    # MLlib requires at least one feature, so fall back to an empty term, which never matches.
    term_rows = sorted(model.terms.select("term", "idf", "weights").collect())
    terms, idf, weights = zip(
        *(term_rows or [("", 0.0, [0.0] * num_classes)]), strict=True
    )

    # Send one joined string and split it in the JVM, as Py4J transfers a list one term at a time.
    separator = uuid.uuid4().hex
    vocabulary = jvm.java.util.regex.Pattern.compile(separator).split(
        separator.join(terms), -1
    )
    mllib = jvm.org.apache.spark.mllib
    idf_vector = JavaWrapper._new_java_obj(
        "org.apache.spark.mllib.linalg.Vectors.fromML", DenseVector(idf)
    )
    # Document frequencies are not stored with the model, and scoring does not use them.
    doc_freqs = model.terms.sparkSession.sparkContext._gateway.new_array(
        jvm.long, len(terms)
    )
    matrix = DenseMatrix(
        num_classes, len(terms), np.array(weights).T.ravel(), isTransposed=True
    )
    intercepts = DenseVector(model.intercepts)

    vectorizer = _create_fitted_stage(CountVectorizerModel, vocabulary)
    idf_model = _create_fitted_stage(
        IDFModel, mllib.feature.IDFModel(idf_vector, doc_freqs, 0)
    )
    return PipelineModel(
        [
            vectorizer.setInputCol("words").setOutputCol("counts"),
            idf_model.setInputCol("counts").setOutputCol("features"),
            _create_fitted_stage(
                LogisticRegressionModel, matrix, intercepts, num_classes, True
            ),
            IndexToString(
                inputCol="prediction", outputCol="predicted", labels=list(model.classes)
            ),
        ]
    )


def _create_fitted_stage[T: JavaModel](cls: type[T], *args: object) -> T:
    """Create a fitted stage through its JVM constructor, which MLlib does not expose in Python."""
    java_class = (
        f"{cls.__module__.replace('pyspark', 'org.apache.spark')}.{cls.__name__}"
    )
    stage = cls(JavaWrapper._new_java_obj(java_class, cls.__name__, *args))
    stage._transfer_params_from_java()
    return stage
