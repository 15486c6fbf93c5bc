"""Gap-based sessionisation of events and time intervals."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.dates import time_bucket


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge each key's intervals (``first_at`` to ``last_at``) that are at most ``max_gap`` apart.

    A single event is a zero-length interval. The output is also intervals, so existing sessions can
    be merged incrementally with new events. ``aggregations`` maps additional columns to their
    aggregate functions, such as ``F.sum`` or ``F.min``.

    Intervals that start in the same time bucket of width ``max_gap`` always share a session, so
    they are merged before the shuffle. Even for a hot key, the window then processes at most one
    row per bucket.
    """
    agg_exprs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *(aggregate(name).alias(name) for name, aggregate in aggregations.items()),
    ]
    buckets = intervals.groupBy(
        *keys, time_bucket("first_at", max_gap).alias("_slot")
    ).agg(*agg_exprs)

    window = Window.partitionBy(*keys).orderBy("_slot")
    previous_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        buckets.withColumn(
            "_breaks", F.col("first_at") > previous_max_end + F.lit(max_gap)
        )
        .withColumn("_run", F.count_if("_breaks").over(cumulative_window))
        .groupBy(*keys, "_run")
        .agg(*agg_exprs)
        .drop("_run")
    )
