"""Edit-similarity self-join over lines, using built-in Spark functions.

The longer line of a pair is split into more chunks than its allowed number of edits. Each edit
affects only one chunk, so the surplus chunks must appear unchanged in the other line, near the same
position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Pairs with fewer matching chunks are pruned
and the rest are verified.

Chunks are short (four characters at similarity 0.8), so the text after them must also match. Along
the line, the running count of chunks minus edits rises from 0 to the surplus, by at most 1 per
chunk. The chunk that takes it permanently above a given value has no edits, and the next n chunks
have at most n, leaving n of their halves unchanged. Each chunk is therefore indexed twice, once
with each half of the next chunk, and a match only counts if enough of the later halves also match.

Most false positives come from a few frequent chunks. Each line omits its most frequent chunks from
the index and requires one fewer match for each, as if they had all matched.

The join has no false negatives, but its cost is quadratic in the number of lines of similar length.
The work is split into tiles of bounded size, and nothing is broadcast.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from caseload.llm.simhash import with_edit_verdict
from caseload.llm.staging import stage_table
from caseload.session import session_conf

# These tuning constants do not affect the result.
# A tile indexes as many chunks as _BATCH_CHARS characters yield at _USUAL_WIDTH, and probes the
# index with _LOOKUP_MULTIPLE times that many characters.
_BATCH_CHARS, _USUAL_WIDTH = 2_000_000, 4
_LOOKUP_MULTIPLE = 2
# Wider chunks would barely improve selectivity.
_WIDEST_CHUNK = 6
# A line requires a base number of matches, plus one per _SURPLUS_PER_MATCH surplus chunks. Fewer
# would send dissimilar lines to verification; more would require indexing frequent chunks.
_FEWEST_MATCHES, _SURPLUS_PER_MATCH = 3, 5
# Longer lines have more false positives and cost more to verify, so half their surplus must match.
_LONG_LINE_CHARS = 4000
# Number of half-chunks compared after each chunk. Their hashes are packed into one long.
_HALVES = 6
_HALF_BITS = 64 // _HALVES
_HALF_MASK = (1 << _HALF_BITS) - 1
# Stage the accumulated edges after this many waves to keep the union's query plan small.
_GATHERED_WAVES = 16

# Allow rows partitioned by tile to be joined on the tile plus other keys without another shuffle.
_JOIN_WITHIN_TILES = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# Positions within a line cannot overflow, and overflow checks would cost more than the lookups.
_UNCHECKED_SUMS = {"spark.sql.ansi.enabled": "false"}


class _Shard(NamedTuple):
    """One of ``parts`` shards of the lines within a length range."""

    shortest: int
    longest: int
    part: int
    parts: int


def allowed_edits(longer_length: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance for a similar pair, given the longer line's length."""
    return F.floor(longer_length * (1 - min_similarity) + 1e-9).cast("int")


def find_similar_pairs(
    lines: DataFrame, min_similarity: float, lines_per_task: int
) -> DataFrame:
    """Return staged edges ``(a, b)`` between all similar lines that differ in ``component``.

    Each line has a unique ``node`` and ``text``, plus the text's ``length``. A tile probes the
    chunk index of one batch of longer lines with up to roughly ``lines_per_task`` lines. Tiles run
    in waves, so only one wave's replicated lines are on disk at a time.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1.")
    lines = lines.withColumn("allowed", allowed_edits(F.col("length"), min_similarity))
    max_width = F.expr("int(length DIV (allowed + 1))")
    lines = lines.withColumn("width", F.least(max_width, F.lit(_WIDEST_CHUNK)))
    histogram = sorted(lines.groupBy("length", "allowed", "width").count().collect())
    tiles_per_wave = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    edges = [lines.selectExpr("node AS a", "node AS b").limit(0)]
    for width in sorted({row.width for row in histogram if row.allowed}):
        tiles = _plan_tiles(histogram, width, lines_per_task)
        while wave := list(islice(tiles, tiles_per_wave)):
            with session_conf(lines.sparkSession, _JOIN_WITHIN_TILES | _UNCHECKED_SUMS):
                checked_pairs = stage_table(_verify_candidates(lines, wave, width))
            edges.append(checked_pairs.filter("is_similar").select("a", "b"))
            if len(edges) > _GATHERED_WAVES:
                edges = [_union_and_stage(edges)]
    return _union_and_stage(edges)


def _union_and_stage(tables: list[DataFrame]) -> DataFrame:
    return stage_table(reduce(lambda a, b: a.union(b), tables))


def _plan_tiles(
    histogram: list[Row], width: int, lines_per_task: int
) -> Iterator[tuple[_Shard, _Shard]]:
    """Yield ``(index shard, probe shard)`` pairs for the lines chunked at this width."""
    indexed = [row for row in histogram if row.allowed and row.width == width]
    for group, n_parts in _plan_batches(indexed, _BATCH_CHARS * width // _USUAL_WIDTH):
        min_length, max_length = group[0].length - group[0].allowed, group[-1].length
        probe_histogram = [
            row for row in histogram if min_length <= row.length <= max_length
        ]
        n_lines = sum(row["count"] for row in probe_histogram)
        n_chars = sum(row.length * row["count"] for row in probe_histogram)
        n_probe_shards = ceil(
            max(n_lines / lines_per_task, n_chars / (_LOOKUP_MULTIPLE * _BATCH_CHARS))
        )
        for part in range(n_parts):
            index_shard = _Shard(group[0].length, max_length, part, n_parts)
            yield from (
                (index_shard, _Shard(min_length, max_length, n, n_probe_shards))
                for n in range(n_probe_shards)
            )


def _plan_batches(
    histogram: list[Row], batch_chars: int
) -> list[tuple[list[Row], int]]:
    """Group ascending lengths and return each group with the number of batches it needs."""
    groups, char_counts = [], []
    for row in histogram:
        if not groups or char_counts[-1] + row.length * row["count"] > batch_chars:
            groups.append([])
            char_counts.append(0)
        groups[-1].append(row)
        char_counts[-1] += row.length * row["count"]
    return [
        (group, ceil(total / batch_chars)) for group, total in zip(groups, char_counts)
    ]


def _verify_candidates(
    lines: DataFrame, tiles: list[tuple[_Shard, _Shard]], width: int
) -> DataFrame:
    """Compute ``is_similar`` per candidate. Steps are keyed by tile to avoid shuffling pairs."""
    index_shards, probe_shards = zip(*tiles)
    index_lines = _partition_by_tile(
        lines.filter(F.col("width") == width), index_shards
    )
    probe_lines = _partition_by_tile(lines, probe_shards)
    texts_a = index_lines.selectExpr("tile", "node AS a", "text AS text_a", "allowed")
    texts_b = probe_lines.selectExpr("tile", "node AS b", "text AS text_b")
    pairs = _find_candidates(index_lines, probe_lines, width)
    pairs = pairs.join(texts_a.hint("shuffle_hash"), ["tile", "a"])
    pairs = pairs.join(texts_b.hint("shuffle_hash"), ["tile", "b"])
    return with_edit_verdict(pairs).select("a", "b", "is_similar")


def _partition_by_tile(lines: DataFrame, shards: tuple[_Shard, ...]) -> DataFrame:
    """Put each shard's lines in their own partition, with the shard's index as ``tile``."""
    min_length = min(s.shortest for s in shards)
    max_length = max(s.longest for s in shards)
    shards_sql = ", ".join(
        f"struct{(tile, *shard)}" for tile, shard in enumerate(shards)
    )
    tiled = lines.filter(F.col("length").between(min_length, max_length))
    tiled = tiled.select(
        "*", F.inline(F.expr(f"array({shards_sql})")).alias("tile", *_Shard._fields)
    )
    tiled = tiled.filter(
        "length BETWEEN shortest AND longest AND pmod(node, parts) = part"
    )
    return tiled.select("tile", *lines.columns).repartitionById(len(shards), "tile")


def _find_candidates(
    index_lines: DataFrame, probe_lines: DataFrame, width: int
) -> DataFrame:
    """Return pairs where enough chunks of ``a`` occur in ``b`` within the allowed position shift.

    Shifting a chunk by one character, relative to either end of the line, takes one edit on that
    side of the chunk. The two sides together cannot exceed the allowed edits, and the surplus
    chunks can always be chosen so that neither side has more edits than chunks.
    """
    index = _build_chunk_index(_extract_chunks(index_lines, width), width)
    matches = _build_probe_keys(probe_lines, width).join(
        index.hint("shuffle_hash"), ["tile", "key"]
    )
    length_diff = F.col("length") - F.col("length_b")
    max_edits = F.col("allowed")
    first = F.col("first")
    last = F.col("last")
    n_chunks = F.expr(f"length DIV {width}")
    max_left_shift = F.least(
        first,
        n_chunks - 1 - first + length_diff,
        F.shiftright(max_edits + length_diff, 1),
    )
    max_right_shift = F.least(
        last,
        n_chunks - 1 - last - length_diff,
        F.shiftright(max_edits - length_diff, 1),
    )
    matches = matches.filter(
        length_diff.between(0, max_edits)
        & F.col("place").between(
            first * width - max_left_shift, last * width + max_right_shift
        )
        & ((length_diff > 0) | (F.col("a") < F.col("b")))
        & (F.col("component") != F.col("component_b"))
        & _following_halves_match(width)
    )
    counts = matches.groupBy("tile", "b", "a", "length", "allowed").agg(
        F.sum("count").alias("count"), F.bit_or("bits").alias("bits")
    )
    # Both are upper bounds: a chunk may be counted twice, and each bit represents every 64th chunk.
    max_matches = F.least("count", F.bit_count("bits") * F.ceil(n_chunks / 64))
    return counts.filter(max_matches >= _required_matches(width)).select(
        "tile", "a", "b"
    )


def _required_matches(width: int) -> Column:
    """Return how many indexed chunks must match. Each line indexes this many plus ``allowed``."""
    surplus = f"(length DIV {width} - allowed)"
    per_match = f"if(length > {_LONG_LINE_CHARS}, 2, {_SURPLUS_PER_MATCH})"
    return F.expr(f"least({surplus}, {_FEWEST_MATCHES} + {surplus} DIV {per_match})")


def _following_halves_match(width: int) -> Column:
    """Check that at least n halves of the n chunks ``following`` a match agree, for each n > 1."""
    half_matches = [
        f"int({_following_half(n)} IN ({', '.join(f'half_{offset}' for offset in _half_offset_range(n, width))}))"
        for n in range(_HALVES)
    ]
    conditions = (
        f"{' + '.join(half_matches[: 2 * n])} >= {n}"
        for n in range(2, _HALVES // 2 + 1)
    )
    return F.expr(" AND ".join(conditions))


def _build_probe_keys(lines: DataFrame, width: int) -> DataFrame:
    """Return every possible join ``key`` at each ``place``, with the following half-chunk hashes."""
    offsets = sorted(
        {offset for n in range(_HALVES) for offset in _half_offset_range(n, width)}
    )
    probes = _hash_chunks_by_position(lines, width, 1).selectExpr(
        *(
            "tile",
            "chunk",
            "place",
            "node AS b",
            "component AS component_b",
            "length AS length_b",
        ),
        *(f"{_half_hash(offset, width)} AS half_{offset}" for offset in offsets),
    )
    grams = [
        f"hash(chunk, {n}, half_{offset})"
        for n in (0, 1)
        for offset in _half_offset_range(n, width)
    ]
    when_clauses = " ".join(
        f"WHEN {variant} THEN {gram}" for variant, gram in enumerate(grams)
    )
    probes = probes.withColumn("way", F.explode(F.lit(list(range(len(grams))))))
    join_key = F.expr(f"hash(CASE way {when_clauses} END, int(2 * place >= length_b))")
    return probes.withColumn("key", join_key).drop("chunk", "way")


def _build_chunk_index(chunks: DataFrame, width: int) -> DataFrame:
    """Index chunks with one ``key`` per half of the next chunk and reachable side of the midpoint.

    Relative to the midpoint of each line, a chunk shifts by at most half the allowed edits.
    """
    grams = (F.expr(f"hash(chunk, {n}, {_following_half(n)})") for n in (0, 1))
    # Lookups are much faster when rows with the same key are contiguous.
    entries = chunks.withColumn("gram", F.explode(F.array(*grams)))
    entries = entries.sortWithinPartitions(
        F.expr("shiftleft(bigint(gram), 32) | first")
    )
    min_side = F.expr(f"int(2 * first * {width} - allowed >= length)")
    max_side = F.expr(f"int(2 * last * {width} + allowed >= length)")
    entries = entries.withColumn("side", F.explode(F.sequence(min_side, max_side)))
    return entries.withColumn("key", F.hash("gram", "side")).drop(
        "chunk", "gram", "side"
    )


def _extract_chunks(lines: DataFrame, width: int) -> DataFrame:
    """Aggregate identical chunks per line segment into ``count``, ``first``, ``last`` and ``bits``.

    Chunks are identical only if their ``following`` halves also match. Aggregating by segment
    avoids joining every chunk to every position when a line repeats a single word.
    """
    halves = (_half_hash(_half_start(n, width), width) for n in range(_HALVES))
    following = (
        f"shiftleft(bigint({half}), {n * _HALF_BITS})" for n, half in enumerate(halves)
    )
    chunks = _hash_chunks_by_position(lines, width, width).withColumn(
        "following", F.expr(" | ".join(following))
    )
    chunks = _select_rarest_chunks(chunks, width).withColumn(
        "number", F.expr(f"int(place DIV {width})")
    )
    chunks = chunks.withColumn("stretch", F.expr("place DIV (allowed DIV 2 + 1)"))
    line_cols = ("tile", "node", "component", "length", "allowed")
    chunks = chunks.groupBy(*line_cols, "chunk", "following", "stretch").agg(
        F.count("*").alias("count"),
        F.min("number").alias("first"),
        F.max("number").alias("last"),
        F.expr("bit_or(shiftleft(1L, number % 64)) AS bits"),
    )
    return chunks.drop("stretch").withColumnRenamed("node", "a")


def _select_rarest_chunks(chunks: DataFrame, width: int) -> DataFrame:
    """Select the chunks to index for each line, keeping those least frequent in its batch."""
    chunks = chunks.withColumn(
        "uses", F.count("*").over(Window.partitionBy("chunk", "tile"))
    )
    rank = F.row_number().over(
        Window.partitionBy("node", "tile").orderBy("uses", "place")
    )
    n_indexed = F.col("allowed") + _required_matches(width)
    return chunks.withColumn("rank", rank).filter(F.col("rank") <= n_indexed)


def _hash_chunks_by_position(lines: DataFrame, width: int, step: int) -> DataFrame:
    """Return the ``chunk`` hash at each ``place``, with the character codes starting there.

    Lines are padded so that the last chunk also has following halves. Hash collisions between
    chunks or halves only add candidates.
    """
    span = _half_offset_range(_HALVES - 1, width)[-1] + width // 2
    codes = F.expr(f"transform(split(concat(text, space({span})), ''), c -> ascii(c))")
    positions = F.expr(f"sequence(0, length - {width}, {step})")
    lines = lines.filter(F.col("length") >= width).withColumn("codes", codes)
    lines = lines.withColumn("place", F.explode(positions))
    lines = lines.selectExpr(
        "*", *(f"codes[place + {n}] AS code_{n}" for n in range(span))
    )
    return lines.withColumn("chunk", F.hash(*(f"code_{n}" for n in range(width))))


def _half_start(n: int, width: int) -> int:
    """Return the offset of half-chunk ``n`` after a chunk, relative to that chunk's start."""
    return width * (1 + n // 2) + width // 2 * (n % 2)


def _half_offset_range(n: int, width: int) -> range:
    """Return the offsets that preceding edits can shift half-chunk ``n`` to.

    An insertion counts as an edit to the text that follows it.
    """
    start = _half_start(n, width)
    max_shift = (n + 1) // 2
    return range(start - max_shift, start + max_shift + 1)


def _half_hash(start: int, width: int) -> str:
    size = width // 2
    codes = (
        f"shiftleft(code_{start + n}, {n * _HALF_BITS // size})" for n in range(size)
    )
    return f"(({' ^ '.join(codes) or 0}) & {_HALF_MASK})"


def _following_half(n: int) -> str:
    return f"int(shiftright(following, {n * _HALF_BITS}) & {_HALF_MASK})"
