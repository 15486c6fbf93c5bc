"""Write streaming queries to snapshot tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.session import session_conf
from caseload.sources.scratch import materialize
from caseload.sources.snapshots import SnapshotTable
from caseload.sources.warehouse import Warehouse

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class Batch:
    """A micro-batch of a streaming job. Spark may replay the last one after a restart."""

    job: str
    number: int
    rows: DataFrame

    def write(
        self,
        table: SnapshotTable,
        rows: DataFrame,
        key: Sequence[str],
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert rows, unless the table's commit metadata shows this batch was already applied."""
        if table.receipt(self.job).get("batch", -1) < self.number:
            table.apply_changes(
                rows, key, replacing, {self.job: {"batch": self.number}}
            )


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    apply_batch: Callable[[Batch], None],
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Process all available input, resuming from the job's checkpoint in the target directory.

    State never expires and would outgrow the heap, so it is kept in RocksDB unless the session
    configures another state store. ``state_partitions`` defaults to the session's shuffle
    partition count.
    """

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        # Evaluate the batch exactly once, so state is committed even if every write is skipped.
        # Downstream steps then run as a batch job, with adaptive execution and a known input size.
        apply_batch(Batch(job, batch_id, materialize(rows, warehouse.spark)))

    writer = (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.target_dir}/checkpoints/{job}")
        .trigger(availableNow=True)
    )
    conf = {_STATE_STORE: warehouse.spark.conf.get(_STATE_STORE, _ROCKSDB)}
    if state_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(state_partitions)
    # The query copies the session config on start, so the overrides are only needed here.
    with session_conf(warehouse.spark, conf):
        query = writer.start()
    query.awaitTermination()


def filter_by_batch_keys(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key appears in the batch. A small batch avoids shuffling ``df``."""
    return df.join(batch_df.select(key).distinct(), key, "left_semi")


def read_or_empty(table: SnapshotTable, like: DataFrame) -> DataFrame:
    """Read a table, or return an empty DataFrame with ``like``'s schema if it has no commits."""
    snapshot = table.current()
    if snapshot is not None:
        return table.read(snapshot)
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in like.schema
    )
    return table.spark.range(0).select(*null_columns).limit(0)
