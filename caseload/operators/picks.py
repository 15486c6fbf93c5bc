"""First-row and top-N selection per key.

Spark turns a filter on ``row_number`` into a limit that every task applies before the shuffle, so
each task shuffles only a few rows even for a heavily skewed key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions import ColumnOrName, as_column


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in the column ``place``.

    Column names in ``order_by`` sort ascending with nulls last. The ordering should break all ties,
    or the result is nondeterministic. Null keys form one group.
    """
    sort_cols = [
        F.asc_nulls_last(column) if isinstance(column, str) else column
        for column in order_by
    ]
    ranked = df.withColumn(
        place, F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    )
    return ranked.filter(F.col(place) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key with all its columns, ordered as in :func:`top_per_key`."""
    return top_per_key(df, keys, order_by, 1, place="_place").drop("_place")


def nulls_last(value: ColumnOrName) -> Column:
    """Build a sort key that puts nulls last, for use inside ``min``, ``min_by`` or ``array_min``."""
    return F.struct(F.isnull(value).alias("missing"), as_column(value).alias("value"))
