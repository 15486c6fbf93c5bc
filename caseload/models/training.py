"""Shared helpers for feature tokens, training, model persistence and scoring."""

import logging
from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions import ColumnOrName, as_column
from caseload.operators.unions import union_by_name
from caseload.sources.files import Folder
from caseload.sources.scratch import materialize
from caseload.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Floating-point sums across partitions vary slightly between runs. Round scores to drop that noise.
SCORE_DECIMALS = 6
HASHED_FEATURES = 4096


def feature_tokens(**features: ColumnOrName) -> Column:
    """Build an array of ``name=value`` strings, omitting null values."""
    tokens = (
        F.concat(F.lit(f"{name}="), as_column(value).cast("string"))
        for name, value in features.items()
    )
    return F.array_compact(F.array(*tokens))


def fit_and_save(
    pipeline: Pipeline, train_df: DataFrame, warehouse: Warehouse, name: str
) -> PipelineModel | None:
    """Fit a pipeline, save it as the next model version, and return the reloaded model.

    Duplicate training rows are first collapsed into one row with their count in ``weight``, which
    the pipeline should use as its weight column. Returns None if ``train_df`` is empty.
    """
    weight = F.count("*").cast("double").alias("weight")
    weighted = materialize(train_df.groupBy(*train_df.columns).agg(weight))
    if weighted.isEmpty():
        log.warning("There are no examples for the model %s to learn from.", name)
        return None
    model = pipeline.fit(weighted)

    root = _model_dir(warehouse, name)
    artifact_id = uuid4().hex
    model.save(f"{root}/data/{artifact_id}")
    versions = Folder(warehouse.spark, f"{root}/versions")
    versions.create_text(f"{len(versions.names('*.txt')) + 1:010d}.txt", artifact_id)
    return load_model(warehouse, name)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest fully saved version of a model."""
    root = _model_dir(warehouse, name)
    versions = Folder(warehouse.spark, f"{root}/versions")
    latest_version = versions.last_name("*.txt")
    if latest_version is None:
        raise FileNotFoundError(f"No model has been saved to {root}")
    return PipelineModel.load(f"{root}/data/{versions.read_text(latest_version)}")


def predict_probability(
    train_df: DataFrame,
    score_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    warehouse: Warehouse,
    name: str,
) -> DataFrame:
    """Fit a binary logistic regression and add the predicted ``probability`` to ``score_df``.

    Numeric features are treated as continuous and should be roughly unit scale; all others are
    categorical. Features are hashed, so null and unseen values need no special handling.
    """
    # Add one featureless row per class so the fit is defined even if the training data lacks one.
    prior = score_df.sparkSession.range(2, numPartitions=1).select(
        F.expr("id = 1").alias(label_col)
    )
    label = F.col(label_col).cast("double").alias("label")
    labelled = union_by_name(train_df, prior).select(*feature_cols, label)
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=HASHED_FEATURES
    )
    # With standardization disabled, regularization shrinks rare categories towards the average.
    regression = LogisticRegression(
        weightCol="weight", regParam=0.001, standardization=False, maxIter=40, tol=1e-4
    )
    model = fit_and_save(
        Pipeline(stages=[hasher, regression]), labelled, warehouse, name
    )
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(score_df).withColumn(
        "probability", F.round(probability, SCORE_DECIMALS)
    )


def _model_dir(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.target_dir}/models/{name}"
