"""A month-partitioned snapshot of the billing ledger for consistent reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.dates import month_label
from caseload.functions.money import to_cents, sum_cents_as_dollars
from caseload.sources.snapshots import SnapshotTable
from caseload.sources.warehouse import Warehouse

BILLING_SNAPSHOT = "billing_snapshot"
UNDATED = "none"


def publish_billing_snapshot(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish ``billing_snapshot`` and return a per-month manifest of the published data."""
    warehouse = Warehouse.for_writing(spark, data_dir, target_dir)
    published = publish_by_month(
        warehouse["billing"], warehouse.table(BILLING_SNAPSHOT)
    )
    return published.groupBy("paid_month").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("case_id").alias("case_count"),
        sum_cents_as_dollars(to_cents("amount")).alias("total_amount"),
    )


def publish_by_month(billing: DataFrame, table: SnapshotTable) -> DataFrame:
    """Stage a month-partitioned snapshot and commit it only if its row count matches the source."""
    df = billing.withColumn(
        "paid_month", F.coalesce(month_label("paid_on"), F.lit(UNDATED))
    )
    # Rebalance for well-sized files: large months are split across tasks, small ones coalesced.
    staged = table.stage(
        df.hint("rebalance", "paid_month"), partition_by=["paid_month"]
    )
    expected = billing.count()
    written = table.read(staged).count()
    if written != expected:
        raise RuntimeError(
            f"Snapshot not published: it has {written} rows, not {expected}."
        )
    return table.read(table.commit(staged))
