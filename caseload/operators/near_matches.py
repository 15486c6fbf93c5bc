"""An exact similarity join for strings within edit distance two, without comparing all pairs.

When a string is split into segments, two edits affect at most two of them. The rest appear
unchanged in any matching string, shifted by a bounded offset (Li, Deng, Wang and Feng, "Pass-Join",
2011). One side is indexed by a signature of the unedited text for each choice of two edited
segments. The other side generates probe signatures for what that text would have to be. Only
strings that share a signature are compared, so a large block is spread over many small groups with
no false negatives.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
SEGMENTS = 5

# An edit pattern: the indices of the two edited segments, the total change in length, and the
# part of that change caused by the first edited segment.
_Shape = tuple[int, int, int, int]


def near_matches(
    left: DataFrame, right: DataFrame, blocking_keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return distinct matches as ``blocking_keys``, ``left_text``, ``right_text`` and ``distance``.

    Both sides need ``text_col`` and the ``blocking_keys`` columns, which must match exactly. An
    edit inserts, deletes or substitutes one code point.
    """
    segment_pairs = list(combinations(range(SEGMENTS), MAX_EDITS))
    index_patterns = [(first, second, 0, 0) for first, second in segment_pairs]
    probe_patterns = [
        pattern
        for first, second in segment_pairs
        for pattern in _edited_shapes(first, second)
    ]
    probe_signatures = _signatures(
        left, blocking_keys, text_col, probe_patterns, "left_text"
    )
    index_signatures = _signatures(
        right, blocking_keys, text_col, index_patterns, "right_text"
    )
    # Spark's size estimate ignores the signature fan-out, so force a sort-merge join, not a broadcast.
    candidates = probe_signatures.join(
        index_signatures.hint("merge"), [*blocking_keys, "signature"]
    )
    distance = F.levenshtein("left_text", "right_text", MAX_EDITS)
    return (
        candidates.select(
            *blocking_keys, "left_text", "right_text", distance.alias("distance")
        )
        .filter("distance >= 0")
        .distinct()
    )


def _edited_shapes(first: int, second: int) -> list[_Shape]:
    """List edit patterns: adjacent segments share any two edits; others get exactly one each."""
    if second == first + 1:
        return [
            (first, second, length_delta, 0)
            for length_delta in range(-MAX_EDITS, MAX_EDITS + 1)
        ]
    return [
        (first, second, shift + second_shift, shift)
        for shift in (-1, 0, 1)
        for second_shift in (-1, 0, 1)
    ]


def _signatures(
    df: DataFrame,
    blocking_keys: Sequence[str],
    text_col: str,
    patterns: Sequence[_Shape],
    text_alias: str,
) -> DataFrame:
    """Hash the three substrings around the edited segments, per distinct string and edit pattern."""

    def segment_offset(segment: str) -> str:
        return f"CAST(size * ({segment}) DIV {SEGMENTS} AS INT)"

    prefix = f"left({text_alias}, {segment_offset('first')})"
    middle = f"substr({text_alias}, {segment_offset('first + 1')} + shift + 1, {segment_offset('second')} - {segment_offset('first + 1')})"
    suffix = f"right({text_alias}, size - {segment_offset('second + 1')})"
    patterns_sql = ", ".join(map(str, patterns))
    return (
        df.select(*blocking_keys, F.col(text_col).alias(text_alias))
        .dropna()
        .distinct()
        .selectExpr(
            "*", f"inline(array({patterns_sql})) AS (first, second, growth, shift)"
        )
        .withColumn("size", F.length(text_alias) - F.col("growth"))
        .filter("size >= 0")
        .selectExpr(
            *blocking_keys,
            text_alias,
            f"xxhash64(size, first, second, {prefix}, {middle}, {suffix}) AS signature",
        )
    )
