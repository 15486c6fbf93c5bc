"""Streaming jobs that track leads from form submissions, screening calls and decisions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.money import null_to_zero
from caseload.functions.text import valid_phone_key
from caseload.operators.joins import join_lookup
from caseload.operators.runs import merge_intervals
from caseload.operators.unions import union_by_name
from caseload.plans.codes import with_label
from caseload.plans.leads import is_contract, screenings
from caseload.settings import REPORT_DEFAULTS, ReportSettings
from caseload.sources.warehouse import Warehouse
from caseload.streaming.runner import (
    Batch,
    run_stream,
    read_or_empty,
    filter_by_batch_keys,
)

OUTCOMES_TABLE = "lead_outcomes"
DEADLINES_TABLE = "screening_deadlines"
PENDING_CALLS_TABLE = "calls_awaiting_form"
BURSTS_TABLE = "submission_bursts"


def stream_latest_decision(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    settings: ReportSettings = REPORT_DEFAULTS,
) -> DataFrame:
    """Upsert each lead's highest-id decision into ``lead_outcomes``, in any arrival order."""
    warehouse = Warehouse.for_writing(spark, data_dir, target_dir)
    table = warehouse.table(OUTCOMES_TABLE)

    def apply_batch(batch: Batch) -> None:
        batch.write(table, batch.rows, ["submission_id"])

    decisions = warehouse.stream("decisions", files_per_batch)
    outcomes = lead_outcomes(decisions, warehouse["lookups"], settings)
    run_stream(outcomes, warehouse, "stream_latest_decision", apply_batch, "update")
    return read_or_empty(table, like=outcomes)


def lead_outcomes(
    decisions: DataFrame, lookups: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Return each lead's latest decision and decision summary. Accepts streaming input."""
    outcomes = (
        decisions.filter(F.isnotnull("submission_id"))
        .groupBy("submission_id")
        .agg(
            F.max("id").alias("decision_id"),
            F.max_by("status_id", "id").alias("status_id"),
            F.max_by("contract_price", "id").alias("contract_price"),
            F.count("*").alias("decision_count"),
            (F.count_if(is_contract(settings)) > 0).alias("ever_contracted"),
        )
    )
    return with_label(outcomes, lookups, "status", "status_id", "status").select(
        "submission_id",
        "decision_id",
        "status_id",
        "status",
        "contract_price",
        "decision_count",
        "ever_contracted",
    )


def stream_screening_deadline(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    within_hours: int = 24,
) -> DataFrame:
    """Track in ``screening_deadlines`` whether each web form received a screening call on time.

    A form is marked as missed until a timely call arrives. Calls that arrive before their form are
    buffered in ``calls_awaiting_form``. All other calls are aggregated and discarded, whereas a
    stream-stream join would have to keep every call in state indefinitely.
    """
    warehouse = Warehouse.for_writing(spark, data_dir, target_dir)
    table = warehouse.table(DEADLINES_TABLE)
    pending_table = warehouse.table(PENDING_CALLS_TABLE)
    forms = (
        warehouse.stream("submissions", files_per_batch)
        .filter(F.isnotnull("form_filled_date"))
        .selectExpr(
            "id AS submission_id",
            "form_filled_date",
            "0L AS timely_calls",
            "CAST(NULL AS TIMESTAMP_NTZ) AS first_call_at",
            "true AS missed",
        )
    )
    calls = (
        screenings(warehouse.stream("lead_reviews", files_per_batch))
        .filter("submission_id IS NOT NULL AND time_stamp IS NOT NULL")
        .selectExpr("id AS call_id", "submission_id", "time_stamp")
    )

    def apply_batch(batch: Batch) -> None:
        new_forms = batch.rows.filter(F.isnull("call_id")).select(*forms.columns)
        new_calls = batch.rows.filter(F.isnotnull("call_id")).select(*calls.columns)
        existing_forms = filter_by_batch_keys(
            read_or_empty(table, like=forms), new_calls, "submission_id"
        )
        matched_pending = filter_by_batch_keys(
            read_or_empty(pending_table, like=calls), new_forms, "submission_id"
        )
        known_forms = union_by_name(new_forms, existing_forms)

        max_delay = timedelta(hours=within_hours)
        updates = count_calls(
            known_forms, union_by_name(new_calls, matched_pending), max_delay
        )
        batch.write(table, updates, ["submission_id"])
        unmatched_calls = join_lookup(
            new_calls, known_forms, "submission_id", row_id="call_id", how="left_anti"
        )
        batch.write(
            pending_table, unmatched_calls, ["call_id"], replacing=matched_pending
        )

    run_stream(
        union_by_name(forms, calls), warehouse, "stream_screening_deadline", apply_batch
    )
    return read_or_empty(table, like=forms)


def count_calls(forms: DataFrame, calls: DataFrame, max_delay: timedelta) -> DataFrame:
    """Update each form's call metrics with calls made at most ``max_delay`` after submission."""
    filled_at = F.col("form_filled_date")
    call_stats = (
        join_lookup(calls, forms, "submission_id", row_id="call_id", how="inner")
        .filter(F.col("time_stamp").between(filled_at, filled_at + F.lit(max_delay)))
        .groupBy("submission_id")
        .agg(F.count("*").alias("more_calls"), F.min("time_stamp").alias("earliest"))
    )
    return forms.join(call_stats, "submission_id", "left").select(
        "submission_id",
        "form_filled_date",
        (F.col("timely_calls") + null_to_zero("more_calls")).alias("timely_calls"),
        F.least("first_call_at", "earliest").alias("first_call_at"),
        (F.col("missed") & F.isnull("more_calls")).alias("missed"),
    )


def stream_submission_bursts(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize forms by phone into ``submission_bursts`` and return bursts of two or more forms.

    The table also stores single forms, because a late-arriving form can turn one into a burst, as
    well as extend a burst or merge two.
    """
    warehouse = Warehouse.for_writing(spark, data_dir, target_dir)
    table = warehouse.table(BURSTS_TABLE)
    forms = (
        warehouse.stream("submissions", files_per_batch)
        .select(
            valid_phone_key("phone_number").alias("phone"),
            F.col("form_filled_date").alias("first_at"),
            F.col("form_filled_date").alias("last_at"),
            F.lit(1).cast("bigint").alias("forms"),
            F.col("id").alias("first_submission_id"),
        )
        .filter("phone IS NOT NULL AND first_at IS NOT NULL")
    )

    def apply_batch(batch: Batch) -> None:
        existing = filter_by_batch_keys(
            read_or_empty(table, like=forms), batch.rows, "phone"
        )
        aggregations = {"forms": F.sum, "first_submission_id": F.min}
        gap = timedelta(minutes=gap_minutes)
        bursts = merge_intervals(
            union_by_name(existing, batch.rows), ["phone"], gap, aggregations
        )
        batch.write(table, bursts, ["phone", "first_at"], replacing=existing)

    run_stream(forms, warehouse, "stream_submission_bursts", apply_batch)
    return read_or_empty(table, like=forms).filter("forms > 1")
