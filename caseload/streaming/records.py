"""Streaming intake and matter syncs that process export pages as they arrive.

Pages may arrive out of order, so each stored row tracks the export positions of its first and last
source records. A late page then overwrites only the columns for which it takes precedence.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.settings import SYNC_DEFAULTS, SyncSettings
from caseload.sources.crm_export import get_rejected_records
from caseload.sources.views import refresh_views
from caseload.sources.warehouse import Warehouse
from caseload.streaming.runner import Batch, run_stream, filter_by_batch_keys
from caseload.sync.records import INTAKE_SYNC, MATTER_SYNC, RecordSync

_POSITION = "struct<page_id:bigint,record_no:int>"


def stream_sync_intakes(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    settings: SyncSettings = SYNC_DEFAULTS,
) -> DataFrame:
    """Upsert records into ``intakes`` as export pages arrive.

    Each rejected record is written once to ``stream_sync_intakes_quarantine``.
    """
    warehouse = Warehouse.for_writing(spark, data_dir, target_dir)
    return stream_records(INTAKE_SYNC, warehouse, settings, files_per_batch)


def stream_sync_matters(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    settings: SyncSettings = SYNC_DEFAULTS,
) -> DataFrame:
    """Upsert records into ``matters`` as export pages arrive.

    Each rejected record is written once to ``stream_sync_matters_quarantine``.
    """
    warehouse = Warehouse.for_writing(spark, data_dir, target_dir)
    return stream_records(MATTER_SYNC, warehouse, settings, files_per_batch)


def stream_records(
    sync: RecordSync,
    warehouse: Warehouse,
    settings: SyncSettings,
    files_per_batch: int | None,
) -> DataFrame:
    """Run a sync as a streaming query and return its table, which matches the batch sync's."""
    job = f"stream_{sync.job}"
    table = warehouse.table(sync.table)
    quarantine = warehouse.table(f"{job}_quarantine")
    existing = warehouse.stored(sync.table)
    if "last_seen" not in existing.columns:
        null_position = F.lit(None).cast(_POSITION)
        table.publish(
            existing.withColumns(
                {"first_seen": null_position, "last_seen": null_position}
            )
        )
    elif table.current() is None:
        table.publish(existing)

    def apply_batch(batch: Batch) -> None:
        batch.write(
            quarantine, get_rejected_records(batch.rows), ["page_id", "record_no"]
        )
        accepted = batch.rows.filter("kept")
        merged = merge_by_position(
            filter_by_batch_keys(table.read(), accepted, "id"),
            sync.collapse(accepted),
            sync,
        )
        batch.write(table, merged, ["id"])

    records = sync.judge(warehouse.stream("crm_pages", files_per_batch), settings)
    run_stream(records, warehouse, job, apply_batch)
    refresh_views(warehouse.spark, warehouse.target_dir)
    return warehouse[sync.table]


def merge_by_position(
    existing: DataFrame, incoming: DataFrame, sync: RecordSync
) -> DataFrame:
    """Return the full merged row for each incoming id, resolving conflicts by export position.

    Rows that predate the stream have null positions. Their insert-only columns are preserved, and
    any incoming record overwrites their other columns.
    """
    is_earlier = "_stored IS NULL OR new.first_seen < old.first_seen"
    is_later = "old.last_seen IS NULL OR new.last_seen > old.last_seen"
    first_seen_cols = {*sync.insert_only, "first_seen"}
    incoming_cols = set(incoming.columns) - {"id"}

    def merge_column(name: str) -> str:
        if name not in incoming_cols:
            return name
        use_incoming = is_earlier if name in first_seen_cols else is_later
        return f"IF({use_incoming}, new.{name}, old.{name}) AS {name}"

    old = existing.withColumn("_stored", F.lit(True)).alias("old")
    return (
        incoming.alias("new")
        .join(old, "id", "left")
        .selectExpr(*map(merge_column, existing.columns))
    )
