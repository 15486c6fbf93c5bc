"""Table size estimation and hot key detection."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.sources.scratch import materialize

# A key with more rows than this is hot, and is split into salt buckets of about this size.
ROWS_PER_TASK = 250_000


def input_bytes(rows: DataFrame) -> int:
    """Return the stored size of a DataFrame's inputs from plan statistics, without running a job."""
    plan_leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(plan_leaves.apply(i).stats().sizeInBytes())
        for i in range(plan_leaves.size())
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a DataFrame's total input size is within the session's broadcast threshold."""
    return input_bytes(rows) <= broadcast_limit(rows.sparkSession)


class HotKeys:
    """All the non-null keys of a table that have too many rows for one task.

    Counts are computed lazily over the whole table and cached, so joins on the same table and key
    should share an instance. Hot keys affect only partitioning, never query results.
    """

    # Above this size the hot keys use a shuffle join, which adaptive query execution can split.
    MAX_BROADCAST_BYTES = 16 * 1024 * 1024

    def __init__(self, rows: DataFrame, *keys: str):
        self._rows, self._keys = rows, keys

    @cached_property
    def table(self) -> DataFrame | None:
        """The hot keys and their salt counts (``pieces``), or None if there are no hot keys."""
        counts = self._rows.select(*self._keys).dropna().groupBy(*self._keys).count()
        salt_count = F.ceil(F.col("count") / ROWS_PER_TASK).alias("pieces")
        hot_keys = materialize(
            counts.select(*self._keys, salt_count).filter("pieces > 1")
        )
        return None if hot_keys.isEmpty() else hot_keys

    def with_pieces(self, rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        """Add a column ``name`` with the salt count of each row's key: 1 unless the key is hot."""
        if self.table is None:
            return rows.withColumn(name, F.lit(1))
        hot_keys = self.table.toDF(*keys, name)
        if input_bytes(hot_keys) <= self.MAX_BROADCAST_BYTES:
            hot_keys = F.broadcast(hot_keys)
        salt_count = F.coalesce(name, F.lit(1)).alias(name)
        return rows.join(hot_keys, list(keys), "left").select(*rows.columns, salt_count)
