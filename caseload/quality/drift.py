"""Detect drift between stored tables and the CRM export, and rebuild history lost to overwrites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.operators.picks import first_per_key
from caseload.operators.running import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from caseload.operators.skew import HotKeys
from caseload.settings import SYNC_DEFAULTS, SyncSettings
from caseload.sources import crm_export
from caseload.sources.crm_export import INTAKE, MATTER, get_latest_records, read_records
from caseload.sources.scratch import materialize
from caseload.sources.warehouse import Warehouse
from caseload.sync.records import intake_exclusion

STATUS_HISTORY_TABLE = "intake_status_history"

MONITORED_MATTER_FIELDS = (
    "status",
    "department",
    "contract_total",
    "matter_fee_paid",
    "client_phone_number",
    "contract_coordinator",
)

# The fields that determine whether an intake is synced.
ELIGIBILITY_FIELDS = (
    "specialist_id",
    "matter_id",
    "consulta_qa_status",
    "client_status",
    "client_name",
    "created_date",
    "converted_date",
)


def matter_drift_report(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Sequence[str] = MONITORED_MATTER_FIELDS,
) -> DataFrame:
    """Return one row per field that differs between a stored matter and its latest valid export."""
    tables = Warehouse(spark, data_dir)
    exported = get_latest_records(
        crm_export.get_valid_records(read_records(tables["crm_pages"], MATTER))
    )
    differences = field_differences(tables["matters"], exported, fields)
    return differences.withColumnRenamed("id", "matter_id")


def field_differences(
    stored: DataFrame, exported: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the differing fields for ids present in both inputs, with both values as strings."""
    value_pairs = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(f"stored.{name}").cast("string").alias("stored_value"),
            F.col(f"exported.{name}").cast("string").alias("export_value"),
        )
        for name in fields
    )
    return (
        stored.alias("stored")
        .join(exported.alias("exported"), "id")
        .select("id", F.inline(F.array(*value_pairs)))
        .filter("stored_value IS DISTINCT FROM export_value")
    )


def stale_synced_intakes(
    spark: SparkSession, data_dir: str, *, settings: SyncSettings = SYNC_DEFAULTS
) -> DataFrame:
    """Find stored intakes that are no longer exported or eligible. The sync never deletes rows."""
    tables = Warehouse(spark, data_dir)
    records = read_records(tables["crm_pages"], INTAKE.only(*ELIGIBILITY_FIELDS))
    eligibility = get_latest_records(
        records.withColumn("exclusion", intake_exclusion(settings))
    ).select(
        "id", "page_id", "exclusion", F.col("client_status").alias("export_status")
    )
    return (
        tables["intakes"]
        .join(eligibility, "id", "left")
        .select(
            F.col("id").alias("intake_id"),
            F.nvl2("page_id", "exclusion", F.lit("not_exported")).alias("reason"),
            F.col("client_status").alias("stored_status"),
            "export_status",
        )
        .filter(F.isnotnull("reason"))
    )


def intake_status_history(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish ``intake_status_history``, an SCD Type 2 table of each intake's statuses."""
    warehouse = Warehouse.for_writing(spark, data_dir, target_dir)
    observations = materialize(status_observations(warehouse["crm_pages"]))
    return warehouse.table(STATUS_HISTORY_TABLE).publish(status_periods(observations))


def status_observations(pages: DataFrame) -> DataFrame:
    """Return the last exported status per intake and modification time (``valid_from``)."""
    records = (
        read_records(pages, INTAKE.only("last_modified_date", "client_status"))
        .withColumnsRenamed({"id": "intake_id", "last_modified_date": "valid_from"})
        .filter("intake_id <> '' AND valid_from IS NOT NULL")
    )
    latest_first = [crm_export.export_position().desc()]
    return first_per_key(records, ["intake_id", "valid_from"], latest_first).select(
        "intake_id", "valid_from", "client_status"
    )


def status_periods(observations: DataFrame) -> DataFrame:
    """Collapse each intake's consecutive identical statuses into versioned validity periods."""
    window_args = {
        "keys": ["intake_id"],
        "time": "valid_from",
        "hot": HotKeys(observations, "intake_id"),
    }
    previous_status = {"before": running_max(F.struct("valid_from", "client_status"))}
    changes = with_running_aggregates(
        observations, columns=previous_status, inclusive=False, **window_args
    ).filter("before IS NULL OR before.client_status IS DISTINCT FROM client_status")
    versions = with_running_aggregates(
        changes, columns={"version_no": running_sum(F.lit(1))}, **window_args
    )
    next_start = {"valid_to": running_min("valid_from")}
    periods = with_running_aggregates(
        versions, columns=next_start, backwards=True, inclusive=False, **window_args
    )
    return periods.select(
        "intake_id",
        F.col("version_no").cast("int"),
        "client_status",
        "valid_from",
        "valid_to",
    )
