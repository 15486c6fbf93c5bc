"""Streaming payment aggregations that handle late, out-of-order and duplicate rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.dates import local_date
from caseload.functions.money import MONEY, to_dollars, sum_cents_as_dollars
from caseload.plans import ledger
from caseload.settings import REPORT_DEFAULTS, SYNC_DEFAULTS, ReportSettings
from caseload.sources.scratch import materialize
from caseload.sources.warehouse import Warehouse
from caseload.streaming.runner import (
    Batch,
    run_stream,
    read_or_empty,
    filter_by_batch_keys,
)

DAILY_RECEIPTS_TABLE = "daily_receipts"
MONTHLY_FEES_TABLE = "monthly_fee_payments"
DEPOSITS_TABLE = "month_end_deposits"

# The aggregation state is only a few rows per day, regardless of ledger size.
DAILY_STATE_PARTITIONS = 4


def stream_daily_receipts(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    settings: ReportSettings = REPORT_DEFAULTS,
) -> DataFrame:
    """Upsert billing totals by local date and payment status into ``daily_receipts``."""
    warehouse = Warehouse.for_writing(spark, data_dir, target_dir)
    table = warehouse.table(DAILY_RECEIPTS_TABLE)

    def apply_batch(batch: Batch) -> None:
        batch.write(table, batch.rows, ["paid_day", "payment_status"])

    totals = aggregate_daily_totals(
        warehouse.stream("billing", files_per_batch), settings.local_zone
    )
    job = "stream_daily_receipts"
    run_stream(totals, warehouse, job, apply_batch, "update", DAILY_STATE_PARTITIONS)
    return read_or_empty(table, like=totals)


def aggregate_daily_totals(billing: DataFrame, timezone: str) -> DataFrame:
    """Compute the count, sum and max amount per local date and status. Accepts streaming input."""
    return (
        ledger.charges(billing.filter(F.isnotnull("paid_on")))
        .groupBy(
            local_date("paid_on", timezone).alias("paid_day"),
            F.coalesce("payment_status", F.lit("UNKNOWN")).alias("payment_status"),
        )
        .agg(
            F.count("*").alias("payments"),
            sum_cents_as_dollars("cents").alias("total_amount"),
            to_dollars(F.max("cents")).alias("largest_amount"),
        )
    )


def stream_month_end_deposits(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    first_open_date: date = SYNC_DEFAULTS.deposits_from,
) -> DataFrame:
    """Upsert each recent matter's opening-month trust deposits into ``month_end_deposits``.

    Payments are aggregated by matter and month in ``monthly_fee_payments`` even if the matter is
    unknown, so a matter synced after its payments is backfilled on the next run. Totals are only
    rewritten for matters that are new, have a changed open date or received a payment.
    """
    warehouse = Warehouse.for_writing(spark, data_dir, target_dir)
    monthly_table = warehouse.table(MONTHLY_FEES_TABLE)
    table = warehouse.table(DEPOSITS_TABLE)
    matters = warehouse["matters"].filter(F.col("open_date") >= first_open_date)
    monthly_fees = ledger.monthly_fee_payments(
        warehouse.stream("crm_payments", files_per_batch)
    )

    def compute_deposits(selected_matters: DataFrame, fees: DataFrame) -> DataFrame:
        open_dates = selected_matters.selectExpr("id AS matter_id", "open_date")
        totals = ledger.opening_month_deposits(selected_matters, fees).join(
            open_dates, "matter_id"
        )
        return totals.select(
            "matter_id",
            "open_date",
            "payments",
            F.col("deposits").cast(MONEY).alias("iolta_deposits_total"),
            "last_payment_date",
        )

    def apply_batch(batch: Batch) -> None:
        batch.write(monthly_table, batch.rows, ["matter_id", "month"])
        batch_matters = filter_by_batch_keys(
            matters, batch.rows.withColumnRenamed("matter_id", "id"), "id"
        )
        fees = filter_by_batch_keys(monthly_table.read(), batch.rows, "matter_id")
        batch.write(table, compute_deposits(batch_matters, fees), ["matter_id"])

    existing_fees = read_or_empty(monthly_table, like=monthly_fees)
    snapshot = table.current()
    if snapshot is None or "open_date" not in table.read(snapshot).columns:
        table.publish(compute_deposits(matters, existing_fees))
    elif not (
        changed := materialize(_find_open_date_changes(table.read(snapshot), matters))
    ).isEmpty():
        changed_ids = changed.selectExpr("id AS matter_id")
        fees = filter_by_batch_keys(existing_fees, changed_ids, "matter_id")
        table.apply_changes(
            compute_deposits(changed, fees), ["matter_id"], replacing=changed_ids
        )
    run_stream(
        monthly_fees, warehouse, "stream_month_end_deposits", apply_batch, "update"
    )
    return table.read().drop("open_date")


def _find_open_date_changes(totals: DataFrame, matters: DataFrame) -> DataFrame:
    """Return matters whose ``open_date`` differs from ``totals``, with a null date if removed."""
    previous_dates = totals.selectExpr("matter_id AS id", "open_date AS totalled_for")
    joined = matters.select("id", "open_date").join(previous_dates, "id", "full")
    return joined.filter("open_date IS DISTINCT FROM totalled_for").select(
        "id", "open_date"
    )
