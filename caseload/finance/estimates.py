"""Approximate aggregates that shuffle small, mergeable sketches instead of individual rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.finance.receipts import receipts
from caseload.functions.money import to_dollars
from caseload.functions.sketches import distinct_sketch
from caseload.plans.ledger import COMPLETED, has_status
from caseload.sources.warehouse import Warehouse, read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
TRAILING_DAYS = (30, 90)
# Trailing windows are built from pre-aggregated blocks of this many days.
BLOCK_DAYS = 10


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile payment per ledger and month."""
    tables = Warehouse(spark, data_dir)
    estimates = F.percentile_approx(
        "cents", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        receipts(tables["billing"], tables["crm_payments"])
        .groupBy("ledger", "month")
        .agg(
            F.count("cents").alias("payments"),
            *(to_dollars(estimates[i]).alias(name) for i, name in enumerate(QUANTILES)),
        )
        .filter("payments > 0")
    )


def approx_active_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paying cases in the trailing 30 and 90 days for each day with payments."""
    return estimate_active_payers(read_table(spark, data_dir, "billing"))


def estimate_active_payers(billing: DataFrame) -> DataFrame:
    """Build one HLL sketch of payers per day, then merge into blocks and trailing windows."""
    daily_sketches = (
        billing.filter(has_status(COMPLETED))
        .filter("case_id IS NOT NULL AND paid_on IS NOT NULL")
        .groupBy(F.to_date("paid_on").alias("paid_day"))
        .agg(F.count("*").alias("payments"), distinct_sketch("case_id").alias("payers"))
    )
    block_sketches = _merge_trailing_sketches(
        daily_sketches, step=1, periods={"payers": BLOCK_DAYS}
    )
    periods = {f"active_{window_days}": window_days for window_days in TRAILING_DAYS}
    return (
        _merge_trailing_sketches(block_sketches, step=BLOCK_DAYS, periods=periods)
        .filter(F.isnotnull("payments"))
        .withColumns({name: F.hll_sketch_estimate(name) for name in periods})
    )


def _merge_trailing_sketches(
    sketches: DataFrame, step: int, periods: Mapping[str, int]
) -> DataFrame:
    """Merge trailing ``step``-day sketches into longer trailing windows ending on each day."""
    lag = F.col("lag")
    lags = F.lit(list(range(0, max(periods.values()), step)))
    # Sketches are small but expensive to merge, so use more partitions than their size suggests.
    num_partitions = sketches.sparkSession.sparkContext.defaultParallelism
    return (
        sketches.withColumn("lag", F.explode(lags))
        .withColumn("paid_day", F.date_add("paid_day", lag))
        .repartition(num_partitions, "paid_day")
        .groupBy("paid_day")
        .agg(
            F.max(F.when(lag == 0, F.col("payments"))).alias("payments"),
            *(
                F.hll_union_agg(F.when(lag < window_days, F.col("payers"))).alias(name)
                for name, window_days in periods.items()
            ),
        )
    )
