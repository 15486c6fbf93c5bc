"""Predict the probability that a client stops paying, based on a case's early payment history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.dates import elapsed, utc_literal
from caseload.functions.money import null_to_zero
from caseload.models.training import predict_probability
from caseload.operators.joins import join_lookup
from caseload.plans.ledger import COMPLETED, FAILED, has_status
from caseload.sources.scratch import materialize
from caseload.sources.warehouse import Warehouse

MODEL_NAME = "payment_dropout"
TRAIN_BEFORE = datetime(2023, 10, 1)
# Cases opened later are too recent for their outcome to be known.
OPENED_BEFORE = datetime(2024, 9, 1)

# Features come from the observation window. A case is labelled as a dropout if it has no completed
# payment in the outcome window that follows.
OBSERVATION_WINDOW = timedelta(days=60)
OUTCOME_WINDOW = timedelta(days=90)

FEATURES = (
    "log_completed",
    "failed_share",
    "last_paid_week",
    "last_attempt_week",
    "rhythm",
)


def predict_payment_dropout(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    *,
    train_before: datetime = TRAIN_BEFORE,
    opened_before: datetime = OPENED_BEFORE,
) -> DataFrame:
    """Train on cases opened before ``train_before`` and score the rest up to ``opened_before``."""
    warehouse = Warehouse.for_writing(spark, data_dir, target_dir)
    cases = warehouse["legacy_cases"].filter(
        F.col("created_at") < utc_literal(opened_before)
    )
    # Materialize so billing is read once for both training and scoring.
    cases = materialize(early_payment_features(cases, warehouse["billing"]))
    is_train = F.col("opened_at") < utc_literal(train_before)
    train_df = cases.filter(is_train)
    score_df = cases.filter(~is_train)
    return predict_probability(
        train_df, score_df, FEATURES, "dropped_out", warehouse, MODEL_NAME
    ).select("case_id", "dropped_out", "probability")


def early_payment_features(legacy_cases: DataFrame, billing: DataFrame) -> DataFrame:
    """Build the ``dropped_out`` label and ``FEATURES`` for each case.

    Features use only rows that were both dated and created before the observation window ended.
    """
    cases = legacy_cases.selectExpr("id AS case_id", "created_at AS opened_at")
    cutoff = F.col("opened_at") + F.lit(OBSERVATION_WINDOW)
    paid_on = F.col("paid_on")
    is_observed = (paid_on < cutoff) & (F.col("created_at") < cutoff)
    in_outcome_window = (paid_on >= cutoff) & (paid_on < cutoff + F.lit(OUTCOME_WINDOW))
    week = F.greatest(elapsed("opened_at", "paid_on", timedelta(weeks=1)), F.lit(0))
    activity = (
        join_lookup(
            billing, cases, "case_id", row_id=["paid_on", "created_at"], how="inner"
        )
        .groupBy("case_id")
        .agg(
            F.count_if(in_outcome_window & has_status(COMPLETED)).alias(
                "later_payments"
            ),
            F.count_if(is_observed).alias("attempts"),
            F.count_if(is_observed & has_status(COMPLETED)).alias("completed"),
            F.count_if(is_observed & has_status(FAILED)).alias("failed"),
            F.max(F.when(is_observed & has_status(COMPLETED), week)).alias("last_paid"),
            F.max(F.when(is_observed, week)).alias("last_attempt"),
        )
    )
    last_paid, last_attempt = (
        F.coalesce(F.col(name).cast("string"), F.lit("never"))
        for name in ("last_paid", "last_attempt")
    )
    # Cross recency with frequency: a month without a payment is normal for a monthly payer but a
    # risk signal for a weekly one.
    frequency_bucket = F.ceil(F.log2(F.greatest("completed", F.lit(1))))
    return cases.join(activity, "case_id", "left").select(
        "case_id",
        "opened_at",
        (null_to_zero("later_payments") == 0).alias("dropped_out"),
        F.log1p(null_to_zero("completed")).alias("log_completed"),
        null_to_zero(F.try_divide("failed", "attempts")).alias("failed_share"),
        last_paid.alias("last_paid_week"),
        last_attempt.alias("last_attempt_week"),
        F.concat_ws("/", last_paid, frequency_bucket).alias("rhythm"),
    )
