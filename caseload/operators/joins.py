"""Equi-joins that stay parallel when the join key is skewed.

Join keys must have the same names on both sides. A side is broadcast only after a size check. Above
the threshold, rows with a hot key are salted and the matching rows are replicated for every salt
value. Null keys are salted too: they never match, but would otherwise all land in one partition.

Adaptive query execution (AQE) alone is not enough here: it cannot split a join whose other side has
just been grouped by the same key, nor the nullable side of an outer join.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.operators.skew import HotKeys, fits_broadcast, input_bytes

MAX_CODE_LIST_BYTES = 16 * 1024 * 1024

_ROW_PIECE = "_row_piece"
_CHILD_PIECE = "_child_piece"
_PIECES = "_pieces"
_MATCHED = "_matched"

Names = str | Sequence[str]


def join_codes(
    rows: DataFrame, codes: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Join a staff or code list, which does not grow with the data and is normally broadcast."""
    can_broadcast = input_bytes(codes) <= MAX_CODE_LIST_BYTES
    return rows.join(F.broadcast(codes) if can_broadcast else codes, on, how)


def join_lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    on: Names,
    *,
    row_id: Names,
    how: str = "left",
    hot: HotKeys | None = None,
    count_keys: bool = True,
) -> DataFrame:
    """Join ``rows`` on a possibly skewed foreign key to a lookup table with few rows per key.

    Args:
        row_id: Columns that identify a row within its key. The salt is a hash of these columns,
            so partitioning is deterministic across task retries.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        hot: Hot keys to use instead of detecting them in ``rows``, either to share them with
            another join or to take them from a table that is cheaper to scan.
        count_keys: If False, leave hot keys to AQE, which can split this join because it triggers
            a new shuffle of both sides. Null keys are salted either way.
    """
    keys = _join_keys(rows, lookup_table, on)
    if fits_broadcast(lookup_table):
        return rows.join(F.broadcast(lookup_table), keys, how)
    hot = (hot or HotKeys(rows, *keys)) if count_keys else None
    salted = _split(rows, keys, hot, row_id, _ROW_PIECE)
    replicated = _replicate_across_salts(lookup_table, keys, hot, _ROW_PIECE).drop(
        _PIECES
    )
    return salted.join(replicated, [*keys, _ROW_PIECE], how).drop(_ROW_PIECE)


def join_children(
    rows: DataFrame,
    children: DataFrame,
    on: str,
    *,
    row_id: Names,
    child_id: Names,
    hot: HotKeys | None = None,
    hot_children: HotKeys | None = None,
    count_keys: bool = True,
) -> DataFrame:
    """Left join ``children``, returning one row per matching child and handling skew on both sides.

    Options are the same as for :func:`join_lookup`. ``child_id`` and ``hot_children`` are their
    child-side equivalents; ``hot_children`` must only contain keys present in ``children``. A key
    that is hot on both sides is salted on both, and every pair of row and child salts is joined.
    """
    keys = _join_keys(rows, children, on)
    if fits_broadcast(children):
        return rows.join(F.broadcast(children), keys, "left")
    hot = (hot or HotKeys(rows, on)) if count_keys else None
    hot_children = hot_children or HotKeys(children, on)

    left = _replicate_across_salts(
        _split(rows, keys, hot, row_id, _ROW_PIECE), keys, hot_children, _CHILD_PIECE
    )
    right = _split(children, keys, hot_children, child_id, _CHILD_PIECE)
    right = (
        _replicate_across_salts(right, keys, hot, _ROW_PIECE)
        .drop(_PIECES)
        .withColumn(_MATCHED, F.lit(True))
    )
    joined = left.join(right, [on, _ROW_PIECE, _CHILD_PIECE], "left")
    # A replicated row matches under at least one salt, so its unmatched replicas must be dropped.
    is_unmatched_replica = F.isnull(_MATCHED) & (F.col(_PIECES) > 1)
    return joined.filter(~is_unmatched_replica).drop(
        _ROW_PIECE, _CHILD_PIECE, _PIECES, _MATCHED
    )


def match_any(
    rows: DataFrame, codes: DataFrame, keys: Mapping[str, str], into: str
) -> DataFrame:
    """Add an array column ``into`` with the distinct code-list entries that match on any key.

    ``keys`` maps columns of ``rows`` to columns of ``codes``. This replaces a join on
    ``a = x OR b = y``, which Spark would execute as a nested loop join.
    """
    entry = F.struct(*codes.columns)
    match_cols = [f"_matches_{column}" for column in keys]
    for name, (column, code_column) in zip(match_cols, keys.items()):
        codes_by_key = codes.groupBy(F.col(code_column).alias(column))
        rows = join_codes(
            rows, codes_by_key.agg(F.collect_list(entry).alias(name)), column
        )
    matches = F.array_distinct(F.flatten(F.array_compact(F.array(*match_cols))))
    return rows.withColumn(into, matches).drop(*match_cols)


def as_parent_struct(
    table: DataFrame, key: str, foreign_key: str, name: str, *fields: str
) -> DataFrame:
    """Pack ``fields`` into one struct column, so that a left join gives a nullable parent record."""
    return table.select(F.col(key).alias(foreign_key), F.struct(*fields).alias(name))


def _as_list(names: Names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def _join_keys(left: DataFrame, right: DataFrame, on: Names) -> list[str]:
    keys = _as_list(on)
    for key in keys:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(
                f"The join key {key} must have the same type on both sides."
            )
    return keys


def _split(
    rows: DataFrame, keys: list[str], hot: HotKeys | None, row_id: Names, salt_col: str
) -> DataFrame:
    """Assign each row a deterministic salt. Rows with a null key use their full hash as the salt."""
    row_hash = F.xxhash64(*_as_list(row_id))
    has_null_key = reduce(or_, map(F.isnull, keys))
    salt = F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, F.col(_PIECES)))
    return _with_salt_count(rows, keys, hot).withColumn(salt_col, salt).drop(_PIECES)


def _replicate_across_salts(
    rows: DataFrame, keys: list[str], hot: HotKeys | None, salt_col: str
) -> DataFrame:
    """Replicate each row once per salt value of its key."""
    salts = F.sequence(F.lit(0).cast("long"), F.col(_PIECES) - 1)
    return _with_salt_count(rows, keys, hot).withColumn(salt_col, F.explode(salts))


def _with_salt_count(
    rows: DataFrame, keys: list[str], hot: HotKeys | None
) -> DataFrame:
    return (
        hot.with_pieces(rows, keys, _PIECES)
        if hot
        else rows.withColumn(_PIECES, F.lit(1))
    )
