"""Estimate the typical price of a contract as a baseline for spotting outlier quotes."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.dates import utc_literal, utc_time
from caseload.models.training import feature_tokens, fit_and_save
from caseload.plans.leads import is_contract
from caseload.settings import REPORT_DEFAULTS, ReportSettings
from caseload.sources.warehouse import Warehouse

MODEL_NAME = "contract_price"
TRAIN_BEFORE = datetime(2024, 2, 1)
# Estimate in dollars, used when there is no training data.
FALLBACK_PRICE = 5000.0
# L2 prior strength: shrinks each coefficient towards zero with the weight of about this many
# contracts.
PRIOR_CONTRACTS = 0.1
_MAX_VOCAB_SIZE = 2**31 - 1


def estimate_contract_price(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    *,
    train_before: datetime = TRAIN_BEFORE,
    fallback_price: float = FALLBACK_PRICE,
    settings: ReportSettings = REPORT_DEFAULTS,
) -> DataFrame:
    """Train on contracts decided before ``train_before`` and predict prices for the rest.

    A price is the base price for the first case's type times a factor for each additional case, so
    a linear model is fitted to the log price. Each case type ID, free-text case type and bundle
    size has its own coefficient, and unseen values are priced near the average. If there is no
    training data, every prediction is ``fallback_price``.
    """
    warehouse = Warehouse.for_writing(spark, data_dir, target_dir)
    contracts = priced_contracts(warehouse["decisions"], settings)
    is_train = F.col("decided_at") < utc_literal(train_before)
    train_df = contracts.filter(is_train).selectExpr(
        "tokens", "ln(contract_price) AS label"
    )
    reg_param = PRIOR_CONTRACTS / max(train_df.count(), 1)
    pipeline = Pipeline(
        stages=[
            CountVectorizer(
                inputCol="tokens", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
            ),
            LinearRegression(
                weightCol="weight", regParam=reg_param, standardization=False
            ),
        ]
    )
    model = fit_and_save(pipeline, train_df, warehouse, MODEL_NAME)
    score_df = contracts.filter(~is_train)
    price = F.lit(float(fallback_price))
    if model is not None:
        score_df = model.transform(score_df)
        price = F.round(F.exp("prediction"), 2)
    return score_df.select(
        "decision_id", "contract_price", price.alias("predicted_price")
    )


def priced_contracts(decisions: DataFrame, settings: ReportSettings) -> DataFrame:
    """Return contracts that have a date, price and cases, with case features in ``tokens``."""
    first_case_type = F.coalesce("case_type_id", F.get("case_numbers.case_type_id", 0))
    positions = F.sequence(
        F.lit(1), F.size(F.array_distinct("case_numbers.case_number"))
    )
    tokens = F.concat(
        feature_tokens(kind=first_case_type, typed_kind="case_type"),
        F.flatten(
            F.transform(positions, lambda position: feature_tokens(has_case=position))
        ),
    )
    return (
        decisions.filter(is_contract(settings))
        .filter(
            "contract_price > 0 AND decided_at IS NOT NULL AND size(case_numbers) > 0"
        )
        .select(
            F.col("id").alias("decision_id"),
            utc_time("decided_at").alias("decided_at"),
            "contract_price",
            tokens.alias("tokens"),
        )
    )
