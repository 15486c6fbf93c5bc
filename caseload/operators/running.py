"""Running sums, minima and maxima per key over time, without sending a hot key to a single task.

Rows of a hot key are partitioned into hourly buckets. Each bucket's running aggregates are computed
independently, then combined with the totals of the preceding buckets, which take one row per hour.
Every other key uses a single bucket and costs no more than a regular window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from caseload.functions import ColumnOrName
from caseload.functions.dates import time_bucket
from caseload.operators.skew import HotKeys

SLICE_WIDTH = timedelta(hours=1)

_SLICE = "_slice"
_PIECES = "_pieces"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results can be combined. Nulls are ignored."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_min(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def running_max(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Mapping[str, RunningAggregate],
    *,
    hot: HotKeys,
    backwards: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates per key, ordered by ``time``. Keys and timestamps must not be null.

    Args:
        hot: The hot keys to partition into time buckets.
        backwards: Aggregate over following rows instead of preceding rows.
        inclusive: Whether to include rows at the current row's timestamp. If False, timestamps
            must be unique within each key.
    """
    sort_order = F.desc if backwards else F.asc

    def build_window(
        partition_cols: Sequence[str], order_col: str, include_current: bool
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(sort_order(order_col))
        if include_current:
            return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def add_aggregates(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = build_window(partition_cols, time, inclusive)
        return df.withColumns(
            {
                name: spec.aggregate(spec.value).over(window)
                for name, spec in columns.items()
            }
        )

    if hot.table is None:
        return add_aggregates(rows, keys)

    rows = hot.with_pieces(rows, keys, _PIECES)
    is_hot = F.col(_PIECES) > 1
    bucketed = rows.withColumn(
        _SLICE, F.when(is_hot, time_bucket(time, SLICE_WIDTH)).otherwise(0)
    )
    bucket_key = [*keys, _SLICE]
    preceding_cols = {name: f"_carried_{name}" for name in columns}
    preceding_window = build_window(keys, _SLICE, include_current=False)
    preceding_totals = (
        bucketed.filter(is_hot)
        .groupBy(*bucket_key)
        .agg(
            *(
                spec.aggregate(spec.value).alias(preceding_cols[name])
                for name, spec in columns.items()
            )
        )
        .withColumns(
            {
                preceding_cols[name]: spec.aggregate(preceding_cols[name]).over(
                    preceding_window
                )
                for name, spec in columns.items()
            }
        )
    )
    partial_aggregates = add_aggregates(bucketed, bucket_key)
    schema = partial_aggregates.schema
    totals = {
        name: spec.combine(F.col(name), F.col(preceding_cols[name])).cast(
            schema[name].dataType
        )
        for name, spec in columns.items()
    }
    joined = partial_aggregates.join(preceding_totals, bucket_key, "left")
    return joined.withColumns(totals).select(*schema.names).drop(_SLICE, _PIECES)
