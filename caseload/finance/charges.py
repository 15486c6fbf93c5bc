"""Duplicate charge detection and failed payment recovery."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.money import MONEY_TOTAL, to_dollars
from caseload.operators.running import running_min, with_running_aggregates
from caseload.operators.runs import merge_intervals
from caseload.operators.skew import HotKeys
from caseload.plans.ledger import (
    COMPLETED,
    FAILED,
    charges,
    completed_charges,
    has_status,
)
from caseload.sources.warehouse import read_table

_CHARGE_KEY = ["case_id", "cents"]


def double_charge_runs(
    spark: SparkSession, data_dir: str, *, gap_minutes: int = 10
) -> DataFrame:
    """Return runs of duplicate completed charges per case and amount, with the total to refund."""
    billing = read_table(spark, data_dir, "billing")
    return find_double_charges(billing, timedelta(minutes=gap_minutes))


def find_double_charges(billing: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find runs of equal charges on a case, each created within ``max_gap`` of the previous one."""
    charge_intervals = (
        completed_charges(billing)
        .filter("case_id IS NOT NULL AND created_at IS NOT NULL AND cents > 0")
        .selectExpr(*_CHARGE_KEY, "created_at AS first_at", "created_at AS last_at")
        .withColumn("charges", F.lit(1))
    )
    return (
        merge_intervals(charge_intervals, _CHARGE_KEY, max_gap, {"charges": F.sum})
        .filter("charges > 1")
        .select(
            "case_id",
            to_dollars("cents").alias("amount"),
            "first_at",
            "last_at",
            "charges",
            to_dollars(F.expr("cents * (charges - 1)"), MONEY_TOTAL).alias("excess"),
        )
    )


def failed_payment_recovery(
    spark: SparkSession, data_dir: str, *, within_days: int = 14
) -> DataFrame:
    """Flag whether each failed charge's amount was collected on its case within ``within_days``."""
    return find_payment_recoveries(
        read_table(spark, data_dir, "billing"), timedelta(days=within_days)
    )


def find_payment_recoveries(
    billing: DataFrame, recovery_period: timedelta
) -> DataFrame:
    """Find the next success per case and amount with a reverse scan, avoiding a self-join."""
    attempts = charges(
        billing.filter(has_status(FAILED) | has_status(COMPLETED))
    ).filter("case_id IS NOT NULL AND paid_on IS NOT NULL AND cents IS NOT NULL")
    attempts_by_timestamp = attempts.groupBy(*_CHARGE_KEY, "paid_on").agg(
        F.count_if(has_status(FAILED)).alias("attempts"),
        F.bool_or(has_status(COMPLETED)).alias("collected"),
    )
    with_next_success = with_running_aggregates(
        attempts_by_timestamp,
        _CHARGE_KEY,
        "paid_on",
        {"next_collected": running_min(F.when(F.col("collected"), F.col("paid_on")))},
        hot=HotKeys(attempts, *_CHARGE_KEY),
        backwards=True,
        inclusive=False,
    )
    is_recovered = F.col("next_collected") <= F.col("paid_on") + F.lit(recovery_period)
    recovered_at = F.when(is_recovered, F.col("next_collected"))
    return with_next_success.filter("attempts > 0").select(
        "case_id",
        to_dollars("cents").alias("amount"),
        F.col("paid_on").alias("failed_at"),
        "attempts",
        recovered_at.alias("recovered_at"),
        recovered_at.isNotNull().alias("recovered"),
    )
