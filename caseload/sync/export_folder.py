"""Load a directory of export files and publish an audit ledger that accounts for every record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.operators.unions import union_by_name
from caseload.settings import SYNC_DEFAULTS, SyncSettings
from caseload.sources.page_files import read_page_files
from caseload.sources.scratch import cached, materialize
from caseload.sources.warehouse import Warehouse
from caseload.sync.records import INTAKE_SYNC, MATTER_SYNC

LEDGER_TABLE = "load_ledger"
UNIDENTIFIED_TABLE = "load_export_folder_quarantine"

_PAGE_KEY = ("file", "page_id")


def load_export_folder(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    *,
    pages_dir: str,
    settings: SyncSettings = SYNC_DEFAULTS,
) -> DataFrame:
    """Sync intakes and matters from a directory of export files and return per-page load counts.

    Each record is counted once: as rejected, filtered, superseded by a later one, inserted or
    updated. The counts are published to ``load_ledger`` with each page's source file. Unreadable
    pages and invalid records go to the corresponding sync's quarantine table with their source
    file. Files with an unknown page id or CRM object go to ``load_export_folder_quarantine``. None
    of these errors fails the load.
    """
    warehouse = Warehouse.for_writing(spark, data_dir, target_dir)
    pages = materialize(read_page_files(spark, pages_dir))
    is_identified = F.isnotnull("page_id") & F.isnotnull("crm_object")
    unidentified = pages.filter(~is_identified).selectExpr(
        "file", "'unidentified_page' AS reason"
    )
    warehouse.table(UNIDENTIFIED_TABLE).publish(unidentified)

    ledgers = []
    for sync in (INTAKE_SYNC, MATTER_SYNC):
        object_pages = pages.filter(
            is_identified & (F.col("crm_object") == sync.layout.crm_object)
        )
        with cached(sync.judge(object_pages, settings)) as records:
            ledgers.append(
                materialize(
                    build_page_ledger(object_pages, records, warehouse[sync.table])
                )
            )
            sync.load(warehouse, records)
    return warehouse.table(LEDGER_TABLE).publish(union_by_name(*ledgers)).drop("file")


def build_page_ledger(
    pages: DataFrame, records: DataFrame, existing: DataFrame
) -> DataFrame:
    """Count one CRM object's validated records by load outcome, with one row per page."""
    last_position = F.max(F.struct("page_id", "record_no", "file")).alias("last")
    latest = records.filter("kept").groupBy("id").agg(last_position)
    latest = latest.join(existing.selectExpr("id", "true AS is_stored"), "id", "left")
    combined = union_by_name(
        pages.select(*_PAGE_KEY, "crm_object"),
        records.select(*_PAGE_KEY, "record_no", "reason", "kept"),
        latest.selectExpr("last.file", "last.page_id", "is_stored IS NULL AS is_new"),
    )
    aggregations = {
        "crm_object": "max(crm_object)",
        "readable": "count_if(record_no = 0) = 0",
        "records": "count_if(record_no > 0)",
        "rejected": "count_if(record_no > 0 AND reason IS NOT NULL)",
        "filtered": "count_if(reason IS NULL AND NOT kept)",
        "superseded": "count_if(kept) - count(is_new)",
        "inserted": "count_if(is_new)",
        "updated": "count_if(NOT is_new)",
    }
    return combined.groupBy(*_PAGE_KEY).agg(
        *(F.expr(expr).alias(name) for name, expr in aggregations.items())
    )
