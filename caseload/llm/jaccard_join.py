"""Jaccard self-join on word shingles using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Exact duplicates are collapsed into one node, and each node's shingle set gets a fixed-size MinHash
signature. A run starts with all nodes in one bucket. Each bucket samples 1 / threshold signature
positions on average and splits into one child per value at those positions, so a pair at the
threshold is expected to share one child. Small buckets are compared by brute force on their
signatures. In a dense bucket, which splitting barely shrinks, all members are connected directly.
Runs are added until the target recall is met at the depth reached.

Nodes connected in either way are then verified on their full shingle sets. This makes every link
exact and counts it once, and only the texts of those nodes are shingled again.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise
from math import comb, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from caseload.llm.batches import (
    flatten_bytes,
    offsets_to_parent_indices,
    matrix_to_binary_array,
    slice_text_batches,
)
from caseload.llm.corpus import (
    DOCUMENT_KEY,
    join_findings,
    document_sort_key,
    select_keyed_texts,
    select_texts,
    exclude_documents,
)
from caseload.llm.graph import (
    assign_duplicate_classes,
    collapse_exact_duplicates,
    connected_components,
)
from caseload.llm.shingles import (
    SAMPLE_BYTES,
    SIGNATURE_SIZE,
    shingle_hashes,
    minhash_signatures,
)
from caseload.llm.staging import stage_for_join, stage_table
from caseload.llm.tiles import Pairs, Tiles, find_links
from caseload.llm.words import sorted_unique
from caseload.llm.workers import Batches, map_batches

# Computing bucket sizes requires a shuffle, so it is only done every few splits.
_SPLITS_PER_PASS = 3
_EXPECTED_DEPTH = 9
# Prune pairs whose estimated similarity is over this many standard deviations below the threshold.
_SAMPLING_MARGIN = 5
_BLOCK_NODES = 512
_BLOCK_SHINGLES = 250_000
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JoinSettings:
    """Join parameters. ``recall`` is the minimum probability of finding a pair at ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 256

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1] and the recall in (0, 1)."
            )

    def runs_needed(self, depth: int) -> int:
        """Return the number of runs needed to reach the target recall after ``depth`` splits."""
        match_counts = np.arange(SIGNATURE_SIZE + 1)
        match_probs = np.array([float(comb(SIGNATURE_SIZE, n)) for n in match_counts])
        match_probs *= self.threshold**match_counts * (1 - self.threshold) ** (
            SIGNATURE_SIZE - match_counts
        )
        min_draws, extra_draw_prob = divmod(1 / self.threshold, 1)
        survival_probs = np.ones(SIGNATURE_SIZE + 1)
        for _ in range(depth):
            per_draw_probs = match_counts / SIGNATURE_SIZE * survival_probs
            survival_probs = 1 - (1 - per_draw_probs) ** min_draws * (
                1 - extra_draw_prob * per_draw_probs
            )
        return next(
            n
            for n in count(1)
            if match_probs @ (1 - survival_probs) ** n <= 1 - self.recall
        )


def jaccard_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Assign each row to a near-duplicate class.

    Returns ``doc_id``, ``text_hash``, ``class_id``, ``n_links`` and ``kept``. ``n_links`` counts
    the other rows whose shingle sets have a Jaccard index of at least the threshold with this row.
    ``class_id`` is the smallest id in the connected component, and ``kept`` marks that document.

    Case and punctuation are ignored. A text that is shorter than a shingle or contains only symbols
    links only to its exact duplicates; a null or blank text has no links. Null ids sort last, and
    ties on id are broken by text hash. Identical rows link to each other and get the same result.
    Other columns are ignored, and empty input produces empty output.
    """

    def compute_signatures(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            shingles = shingle_hashes(batch["text"], settings.shingle_words)
            fingerprints = [
                xxh3_128_digest(hashes) if len(hashes) else None for hashes in shingles
            ]
            batch = batch.drop_columns("text")
            batch = batch.append_column(
                "fingerprint", pa.array(fingerprints, pa.binary())
            )
            yield batch.append_column(
                "signature", matrix_to_binary_array(minhash_signatures(shingles))
            )

    schema = "doc_id long, text_hash long, fingerprint binary, signature binary"
    signatures = stage_table(
        map_batches(select_keyed_texts(docs), compute_signatures, schema)
    )
    nodes = collapse_exact_duplicates(signatures, document_sort_key(), "signature")

    leaves = _build_candidate_buckets(nodes.select("node", "signature"), settings)
    is_small = F.col("size") <= settings.small_bucket
    small_buckets = leaves.filter(is_small).select(
        "node", "bucket", F.lit(1).alias("blocks")
    )
    candidates = find_links(
        small_buckets.join(nodes.select("node", "copies", "signature"), "node"),
        lambda tiles: _candidate_pairs(tiles, settings.threshold),
    )
    edges = candidates.select("node", "root").union(
        leaves.filter(~is_small).select("node", "hub")
    )
    clusters = connected_components(stage_table(edges.distinct().toDF("a", "b")))
    links = find_links(
        _members_with_shingles(docs, nodes, clusters, settings.shingle_words),
        lambda tiles: _similar_pairs(tiles, settings.threshold),
    )

    representative_key = F.coalesce("first", document_sort_key())
    return assign_duplicate_classes(signatures.drop("signature"), nodes, links).select(
        *DOCUMENT_KEY,
        representative_key["doc_id"].alias("class_id"),
        "n_links",
        (representative_key == document_sort_key()).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep exactly one row per class from ``jaccard_classes``, preserving all columns."""
    classes = stage_table(jaccard_classes(docs, settings).filter("n_links > 0"))
    if (
        classes.filter("kept")
        .groupBy(*DOCUMENT_KEY)
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return exclude_documents(docs, classes.filter("NOT kept"))
    # Identical rows share a join key, so they need an explicit deduplication step.
    representatives = join_findings(docs, classes.filter("kept"), "left_semi")
    return exclude_documents(docs, classes).union(
        representatives.dropDuplicates(["doc_id", "text"])
    )


def _build_candidate_buckets(nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per ``node`` and leaf ``bucket``, with the bucket's ``size`` and ``hub``."""
    leaves = []
    completed_runs = 0
    depth = _EXPECTED_DEPTH
    while completed_runs < (required_runs := settings.runs_needed(depth)):
        leaves_by_pass = list(
            _split_buckets_recursively(
                nodes, range(completed_runs, required_runs), settings
            )
        )
        leaves += leaves_by_pass
        completed_runs = required_runs
        depth = max(depth, len(leaves_by_pass) * _SPLITS_PER_PASS)
    return reduce(DataFrame.union, leaves)


def _split_buckets_recursively(
    nodes: DataFrame, runs: range, settings: JoinSettings
) -> Iterator[DataFrame]:
    """Yield each pass's leaf bucket members for several runs at once, dropping singleton buckets."""
    root_buckets = F.explode(
        F.sequence(F.lit(runs.start), F.lit(runs.stop - 1).cast("long"))
    )
    members = nodes.withColumn("bucket", root_buckets).withColumn(
        "parent_size", F.lit(None).cast("long")
    )
    dense_size_ratio = (0.9 * settings.threshold) ** _SPLITS_PER_PASS
    is_dense = F.coalesce(
        F.col("size") >= dense_size_ratio * F.col("parent_size"), F.lit(False)
    )
    is_leaf = (F.col("size") <= settings.small_bucket) | is_dense
    while True:
        for _ in range(_SPLITS_PER_PASS):
            members = _split(members, settings.threshold)
        buckets = members.groupBy("bucket").agg(
            F.count("*").alias("size"),
            F.min("node").alias("hub"),
            F.max("parent_size").alias("parent_size"),
        )
        buckets = (
            buckets.filter("size > 1")
            .withColumn("is_leaf", is_leaf)
            .drop("parent_size")
        )
        members = stage_table(
            members.select("bucket", "node").join(stage_for_join(buckets), "bucket")
        )
        yield members.filter("is_leaf")
        members = members.filter("NOT is_leaf")
        if members.isEmpty():
            return
        members = members.selectExpr("node", "bucket", "size AS parent_size").join(
            nodes, "node"
        )


def _split(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each member to one child bucket per signature position sampled by its bucket."""

    def hash_mod(modulus: int, *columns: str) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(modulus)).cast("int")

    n_draws = F.floor(1 / threshold + hash_mod(1 << 20, "bucket") / (1 << 20))
    members = members.withColumn("draw", F.explode(F.sequence(F.lit(1), n_draws)))
    start = hash_mod(SIGNATURE_SIZE, "bucket", "draw") * SAMPLE_BYTES + 1
    sample = F.substring("signature", start, F.lit(SAMPLE_BYTES))
    return members.withColumn("bucket", F.xxhash64("bucket", "draw", sample)).drop(
        "draw"
    )


def _candidate_pairs(tiles: Tiles, threshold: float) -> Pairs:
    signatures = (
        flatten_bytes(tiles.rows["signature"])[0]
        .view(np.uint16)
        .reshape(-1, SIGNATURE_SIZE)
    )
    min_matches = SIGNATURE_SIZE * threshold - _SAMPLING_MARGIN * sqrt(
        SIGNATURE_SIZE * threshold * (1 - threshold)
    )
    for left, right in tiles.pairs():
        match_counts = np.bitwise_count(
            (signatures[left] == signatures[right]).view(np.uint64)
        ).sum(axis=1)
        yield left[match_counts >= min_matches], right[match_counts >= min_matches]


def _members_with_shingles(
    docs: DataFrame, nodes: DataFrame, clusters: DataFrame, shingle_words: int
) -> DataFrame:
    """Return clustered nodes with their sorted ``shingles``, using one bucket per cluster."""

    def compute_shingle_sets(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            encoded_sets = [
                sorted_unique(hashes).tobytes()
                for hashes in shingle_hashes(batch["text"], shingle_words)
            ]
            yield batch.drop_columns("text").append_column(
                "shingles", pa.array(encoded_sets, pa.binary())
            )

    clustered_nodes = nodes.join(clusters, "node").selectExpr(
        "first.doc_id", "first.text_hash", "node", "copies", "component AS bucket"
    )
    node_texts = join_findings(select_texts(docs), clustered_nodes, "inner").select(
        "node", "copies", "bucket", "text"
    )
    schema = "node long, copies long, bucket long, shingles binary"
    shingle_sets = stage_table(
        map_batches(node_texts.dropDuplicates(["node"]), compute_shingle_sets, schema)
    )
    block_fraction = F.greatest(
        F.length("shingles") / 8 / _BLOCK_SHINGLES, F.lit(1 / _BLOCK_NODES)
    )
    n_blocks = F.ceil(F.sum(F.least(block_fraction, F.lit(1)))).alias("blocks")
    return shingle_sets.join(
        stage_for_join(shingle_sets.groupBy("bucket").agg(n_blocks)), "bucket"
    )


def _similar_pairs(tiles: Tiles, threshold: float) -> Pairs:
    data, offsets = flatten_bytes(tiles.rows["shingles"])
    shingles = data.view(np.uint64)
    offsets = offsets // 8
    for start, stop in pairwise(tiles.offsets):
        set_offsets = offsets[start : stop + 1]
        intersections = _intersection_sizes(
            shingles[set_offsets[0] : set_offsets[-1]],
            offsets_to_parent_indices(set_offsets),
            stop - start,
        )
        sizes = np.diff(set_offsets)
        is_similar = (
            intersections / (sizes[:, None] + sizes - intersections) >= threshold
        )
        should_compare = np.arange(start, stop) >= tiles.begin[start:stop, None]
        left, right = np.nonzero(is_similar & should_compare)
        yield start + left, start + right


def _intersection_sizes(
    shingles: np.ndarray, set_indices: np.ndarray, n_sets: int
) -> np.ndarray:
    """Count the shingles shared by each pair of distinct sets by multiplying incidence matrices."""
    order = np.argsort(shingles)
    is_repeat = np.diff(shingles[order]) == 0
    matches_previous = np.append(False, is_repeat)
    matches_next = np.append(is_repeat, False)
    is_shared = matches_previous | matches_next
    set_indices = set_indices[order][is_shared]
    columns = np.cumsum(~matches_previous[is_shared]) - 1

    intersections = np.zeros((n_sets, n_sets))
    chunk_width = _MATRIX_CELLS // n_sets
    chunk_starts = np.flatnonzero(np.diff(columns // chunk_width, prepend=-1))
    for start, stop in pairwise([*chunk_starts, len(columns)]):
        incidence = np.zeros((n_sets, columns[stop - 1] % chunk_width + 1), np.float32)
        incidence[set_indices[start:stop], columns[start:stop] % chunk_width] = 1
        intersections += incidence @ incidence.T
    return intersections
