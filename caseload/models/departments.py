"""Infer missing matter departments with a classifier trained on labelled matters."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.rules import flag
from caseload.functions.text import strip_code_suffix
from caseload.models.training import (
    HASHED_FEATURES,
    SCORE_DECIMALS,
    feature_tokens,
    fit_and_save,
)
from caseload.sources.warehouse import Warehouse

MODEL_NAME = "matter_department"
TRAIN_BEFORE = date(2024, 11, 15)


def infer_missing_department(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    *,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Train on labelled matters opened before ``train_before`` and predict for all others.

    Later matters are returned even if already labelled, so they can be used to evaluate the model.
    Predictions are null if there is no training data.
    """
    warehouse = Warehouse.for_writing(spark, data_dir, target_dir)
    tokens = feature_tokens(
        kind="case_type", sub_type=strip_code_suffix("case_sub_type")
    )
    matters = warehouse["matters"].withColumn("tokens", tokens)
    is_train = flag((F.col("department") != "") & (F.col("open_date") < train_before))
    pipeline = Pipeline(
        stages=[
            StringIndexer(
                inputCol="department", outputCol="label", stringOrderType="alphabetAsc"
            ),
            HashingTF(
                inputCol="tokens", outputCol="features", numFeatures=HASHED_FEATURES
            ),
            # Most hash buckets are empty, so default smoothing would outweigh the observed counts.
            NaiveBayes(weightCol="weight", smoothing=0.01),
        ]
    )
    train_df = matters.filter(is_train).select("tokens", "department")
    model = fit_and_save(pipeline, train_df, warehouse, MODEL_NAME)

    score_df = matters.filter(~is_train).selectExpr(
        "id", "tokens", "department AS stored"
    )
    predicted = F.lit(None).cast("string")
    confidence = F.lit(0.0)
    if model is not None:
        score_df = model.transform(score_df)
        departments = F.lit(list(model.stages[0].labelsArray[0]))
        predicted = F.get(departments, F.col("prediction").cast("int"))
        confidence = F.round(
            F.array_max(vector_to_array(F.col("probability"))), SCORE_DECIMALS
        )
    return score_df.select("id", "stored", predicted, confidence).toDF(
        "matter_id", "department", "predicted_department", "confidence"
    )
