"""Extracts that show the sync jobs' inputs and preview their writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.rules import classify
from caseload.operators.merge import upsert
from caseload.operators.unions import union_by_name
from caseload.settings import SYNC_DEFAULTS, SyncSettings
from caseload.sources.crm_export import (
    BRIDGE,
    INTAKE,
    MATTER,
    get_valid_records,
    read_records,
    get_rejected_records,
)
from caseload.sources.warehouse import Warehouse, read_table
from caseload.sync.deposits import DEPOSIT_SYNC, fee_totals
from caseload.sync.records import (
    INTAKE_SYNC,
    MATTER_SYNC,
    RecordSync,
    guarded_intake_fields,
    guarded_matter_fields,
)
from caseload.sync.repairs import ADDRESS_REPAIR, CRM_ID_REPAIR, crm_id_work_list

PAYMENT_SNAPSHOT = "crm_payment_snapshot"


def matter_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number, open date, status and contract total of every stored matter."""
    matters = read_table(spark, data_dir, "matters")
    return matters.select(
        "id", "matter_number", "open_date", "status", "contract_total"
    )


def exported_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each exported bridge record into typed columns, with its page ID and position."""
    records = read_records(read_table(spark, data_dir, "crm_pages"), BRIDGE)
    return records.filter("record_no > 0").select(
        "page_id", "record_no", *BRIDGE.fields
    )


def exported_matters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid exported matter records with nested parent fields flattened into columns."""
    records = get_valid_records(
        read_records(read_table(spark, data_dir, "crm_pages"), MATTER)
    )
    flattened = records.withColumns(guarded_matter_fields())
    return flattened.select("page_id", "record_no", *MATTER.fields)


def exported_intake_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported intake's QA and matter fields, null where the foreign key is missing."""
    parent_cols = guarded_intake_fields()
    schema = INTAKE.only("qa_id", "matter_id", *parent_cols)
    records = read_records(read_table(spark, data_dir, "crm_pages"), schema).filter(
        "record_no > 0"
    )
    return records.withColumns(parent_cols).select(
        "page_id", "record_no", *schema.fields
    )


def rejected_matter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages and records that the matter sync would reject."""
    return get_rejected_records(
        read_records(read_table(spark, data_dir, "crm_pages"), MATTER.checked_part())
    )


def preview_matter_sync(
    spark: SparkSession, data_dir: str, *, settings: SyncSettings = SYNC_DEFAULTS
) -> DataFrame:
    """Dry-run the matter sync and return the merged table with each row's ``merge_action``."""
    return _preview_sync(MATTER_SYNC, Warehouse(spark, data_dir), settings)


def preview_intake_sync(
    spark: SparkSession, data_dir: str, *, settings: SyncSettings = SYNC_DEFAULTS
) -> DataFrame:
    """Dry-run the intake sync and return the merged table with each row's ``merge_action``."""
    return _preview_sync(INTAKE_SYNC, Warehouse(spark, data_dir), settings)


def preview_fee_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the fee totals upsert and return the matters with each row's ``merge_action``."""
    tables = Warehouse(spark, data_dir)
    return upsert(tables["matters"], fee_totals(tables["crm_payments"]), "id")


def preview_crm_id_repair(
    spark: SparkSession, data_dir: str, *, settings: SyncSettings = SYNC_DEFAULTS
) -> DataFrame:
    """Return each submission the CRM ID repair would process, with its first match and outcome."""
    return crm_id_work_list(Warehouse(spark, data_dir), settings)


def preview_sync_counts(
    spark: SparkSession, data_dir: str, *, settings: SyncSettings = SYNC_DEFAULTS
) -> DataFrame:
    """Dry-run each of the five nightly jobs independently and count rows by job and outcome."""
    tables = Warehouse(spark, data_dir)
    outcome = F.coalesce(
        "reason", classify([(F.col("kept"), "written")], "filtered_out")
    )
    job_results = {
        sync.job: sync.judge(tables["crm_pages"], settings).withColumn(
            "outcome", outcome
        )
        for sync in (INTAKE_SYNC, MATTER_SYNC)
    }
    for patch in (DEPOSIT_SYNC, CRM_ID_REPAIR, ADDRESS_REPAIR):
        job_results[patch.job] = patch.work_list(tables, settings)
    outcomes = (
        df.select(F.lit(job).alias("job"), "outcome") for job, df in job_results.items()
    )
    return (
        union_by_name(*outcomes)
        .groupBy("job", "outcome")
        .agg(F.count("*").alias("row_count"))
    )


def publish_payment_snapshot(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish deduplicated CRM payments to ``crm_payment_snapshot`` and return the stored table."""
    warehouse = Warehouse.for_writing(spark, data_dir, target_dir)
    return warehouse.table(PAYMENT_SNAPSHOT).publish(
        warehouse["crm_payments"].distinct()
    )


def _preview_sync(
    sync: RecordSync, tables: Warehouse, settings: SyncSettings
) -> DataFrame:
    return sync.merge(
        tables[sync.table], sync.judge(tables["crm_pages"], settings).filter("kept")
    )
