"""Near-duplicate vectors through learned binary codes and multi-index hashing.

Each substring of a vector's code is its key in one hash table (Norouzi, Punjani and Fleet, 2012),
so codes that differ in fewer bits than there are tables meet in one for certain. Keys get longer
as the vectors get more, which keeps chance meetings rare. A pair is judged in the first table where
it meets, by the cosine of the original vectors.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.batches import sizes_to_offsets, offsets_to_parent_indices
from caseload.llm.binary_codes import Quantiser
from caseload.llm.graph import assign_duplicate_classes, collapse_exact_duplicates
from caseload.llm.staging import stage_for_join, stage_table
from caseload.llm.tiles import Pairs, Tiles, find_links
from caseload.llm.workers import Batches, map_batches

_SHORTEST_KEY_BITS = 20
_BLOCK_NODES = 512
_COMPONENTS_AT_ONCE = 1 << 20


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    cosine: float = 0.98,
    recall: float = 0.9999,
    sample_rows: int = 4096,
) -> DataFrame:
    """Per row of ``vec_id``, ``embedding`` and ``label``: ``n_links``, ``component_id``, ``kept``.

    Rows link if their labels are equal and their cosine, in double precision, is at least
    ``cosine``. No other pair does, and the tables are sized to find one at that cosine with chance
    ``recall``. ``component_id`` is the smallest id that links lead to, and ``kept`` says that it is
    the row's own. The rotations are fitted on at most ``sample_rows`` vectors; all are indexed.

    A null label, or a vector that is null, empty, zero or has a null or non-finite component, links
    with nothing. Nor do vectors of different lengths. Repeated rows link with each other, and a
    null id names a component only if it has no other. Other columns are ignored, and no rows give
    none.
    """
    vector = F.col("embedding").cast("array<double>")
    is_usable = (
        F.col("label").isNotNull()
        & F.forall(vector, lambda x: F.abs(x) < float("inf"))
        & F.exists(vector, lambda x: x != 0)
    )
    hashes = F.xxhash64("label", vector).alias("a"), F.xxhash64(vector, "label").alias(
        "b"
    )
    rows = embeddings.select(
        "vec_id",
        vector.alias("vector"),
        F.xxhash64("label", F.size(vector)).alias("space"),
        F.when(is_usable, F.struct(*hashes)).alias("fingerprint"),
    )
    nodes = collapse_exact_duplicates(rows, F.col("vec_id"), "space", "vector")
    quantiser = _fit_quantiser(nodes, cosine, recall, sample_rows)

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            for part in pa.table(batch).to_batches(max_chunksize=1024):
                keys = quantiser.keys(
                    _unit_vectors(part["vector"], len(quantiser.centre))
                )
                offsets = np.arange(len(keys) + 1) * keys.shape[1]
                yield part.append_column(
                    "keys", pa.ListArray.from_arrays(offsets, keys.ravel())
                )

    schema = (
        "node long, copies long, space long, vector array<double>, keys array<long>"
    )
    coded = stage_table(
        map_batches(nodes.select("node", "copies", "space", "vector"), encode, schema)
    )
    entries = coded.select("node", "space", F.posexplode("keys").alias("table", "key"))
    entries = entries.select(
        "node", "table", F.xxhash64("space", "table", "key").alias("bucket")
    )
    buckets = entries.groupBy("bucket").count().filter("count > 1")
    buckets = buckets.select(
        "bucket", F.ceil(F.col("count") / _BLOCK_NODES).alias("blocks")
    )
    members = entries.join(stage_for_join(buckets), "bucket").join(coded, "node")
    links = find_links(members, lambda tiles: _find_similar_pairs(tiles, cosine))

    component = F.coalesce("first", "vec_id")
    return assign_duplicate_classes(
        rows.select("vec_id", "fingerprint"), nodes, links
    ).select(
        "vec_id",
        "n_links",
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _fit_quantiser(
    nodes: DataFrame, cosine: float, recall: float, sample_rows: int
) -> Quantiser:
    """Fit in a task, where linear algebra has one thread. More only slow such small matrices."""
    total = nodes.count()
    key_bits = max(_SHORTEST_KEY_BITS, total.bit_length())

    def fit(batches: Batches) -> Batches:
        if parts := [batch["vector"] for batch in batches]:
            vectors = pa.concat_arrays(parts)
            sample = _unit_vectors(vectors, int(np.median(vectors.value_lengths())))
            fitted = Quantiser.fit(sample, key_bits, cosine, recall)
            columns = {
                "centre": fitted.centre,
                "projection": fitted.projection.tolist(),
            }
            yield pa.record_batch(columns)

    # Thinning the rows first keeps the tasks' shares of the sample small.
    thinned = nodes.filter(
        F.col("fingerprint.a") % max(1, ceil(total / sample_rows / 2)) == 0
    )
    sample = thinned.orderBy("fingerprint.b").limit(sample_rows).select("vector")
    dimensions = map_batches(
        sample, fit, "centre double, projection array<double>"
    ).collect()
    # Without a usable vector, any code will do.
    centre, projection = zip(*dimensions or [(0.0, [1.0] * key_bits)])
    return Quantiser(np.array(centre), np.array(projection), key_bits)


def _scale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Components and offsets, each vector scaled exactly so that its squares cannot overflow."""
    values = vectors.flatten().to_numpy()
    offsets = sizes_to_offsets(vectors.value_lengths().to_numpy())
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return np.ldexp(values, -exponents[offsets_to_parent_indices(offsets)]), offsets


def _unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """A matrix of unit rows. A vector of another length is padded or wrapped around."""
    values, offsets = _scale_vectors(vectors)
    owners = offsets_to_parent_indices(offsets)
    cells = owners * width + (np.arange(len(values)) - offsets[owners]) % width
    matrix = np.bincount(cells, values, len(vectors) * width).reshape(-1, width)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def _find_similar_pairs(tiles: Tiles, cosine: float) -> Pairs:
    keys = tiles.rows["keys"].flatten().to_numpy().reshape(len(tiles.rows), -1)
    tables = tiles.rows["table"].to_numpy()
    spaces = tiles.rows["space"].to_numpy()
    values, offsets = _scale_vectors(tiles.rows["vector"])
    widths = np.diff(offsets)
    norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
    for left, right in tiles.pairs(max(1, _COMPONENTS_AT_ONCE // widths.max())):
        first_meeting = (keys[left] == keys[right]).argmax(axis=1)
        is_judged_here = (first_meeting == tables[left]) & (
            spaces[left] == spaces[right]
        )
        for width in np.unique(widths[left]):
            chosen = is_judged_here & (widths[left] == width)
            a, b = left[chosen], right[chosen]
            from_offset = np.lib.stride_tricks.sliding_window_view(values, width)
            products = np.vecdot(from_offset[offsets[a]], from_offset[offsets[b]])
            is_close = products / (norms[a] * norms[b]) >= cosine
            yield a[is_close], b[is_close]
