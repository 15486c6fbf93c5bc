"""All-pairs comparison within buckets, without emitting pairs or skewing tasks on large buckets.

Bucket members are hash-partitioned into blocks, and each pair of blocks forms a tile that one task
compares. Output is linear in the members: a link count and one spanning forest edge each.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.batches import sizes_to_offsets, offsets_to_parent_indices
from caseload.llm.staging import stage_table
from caseload.llm.workers import Batches, map_batches

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]

_TILE = ("bucket", "low_block", "high_block")


class Tiles:
    """A batch of complete tiles. Row ``i`` is compared with the rows in ``[begin[i], end[i])``."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.offsets = _run_offsets(rows, _TILE)
        self.end = self.offsets[offsets_to_parent_indices(self.offsets) + 1]
        block_offsets = _run_offsets(rows, (*_TILE, "block"))
        is_diagonal = rows["low_block"].to_numpy() == rows["high_block"].to_numpy()
        self.begin = np.where(
            is_diagonal,
            np.arange(len(rows)) + 1,
            block_offsets[offsets_to_parent_indices(block_offsets) + 1],
        )

    def pairs(self, batch_size: int = 1 << 14) -> Pairs:
        """Yield the row indices of all candidate pairs, roughly ``batch_size`` pairs at a time."""
        pair_counts = self.end - self.begin
        batch_starts = np.flatnonzero(
            np.diff(np.cumsum(pair_counts) // batch_size, prepend=-1)
        )
        for start, stop in pairwise([*batch_starts, len(pair_counts)]):
            offsets = sizes_to_offsets(pair_counts[start:stop])
            parent_indices = offsets_to_parent_indices(offsets)
            left = start + parent_indices
            yield left, self.begin[left] + np.arange(len(parent_indices)) - offsets[
                parent_indices
            ]


def find_links(members: DataFrame, match_pairs: Callable[[Tiles], Pairs]) -> DataFrame:
    """Return a staged table of ``node``, a ``root`` it is connected to, and a ``links`` count.

    ``members`` needs ``bucket``, ``blocks`` (the bucket's block count), ``node``, ``copies`` and any
    columns used by ``match_pairs``. Summing ``links`` over a node's rows gives the total ``copies``
    of all nodes it matched.
    """

    def link_nodes(batches: Batches) -> Batches:
        for batch in _rebatch_by_tile(batches):
            nodes, row_to_node = np.unique(
                batch["node"].to_numpy(), return_inverse=True
            )
            copies = batch["copies"].to_numpy()
            roots = np.arange(len(nodes))
            link_counts = np.zeros(len(nodes), np.int64)
            for left, right in match_pairs(Tiles(batch)):
                np.add.at(link_counts, row_to_node[left], copies[right])
                np.add.at(link_counts, row_to_node[right], copies[left])
                _union_roots(roots, row_to_node[left], row_to_node[right])
            result = pa.record_batch(
                {"node": nodes, "root": nodes[roots], "links": link_counts}
            )
            yield result.filter(link_counts > 0)

    tiles = members.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    tiles = tiles.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tiles = tiles.withColumns(
        {
            "low_block": F.least("block", "other"),
            "high_block": F.greatest("block", "other"),
        }
    ).drop("blocks", "other")
    tiles = tiles.repartition(*_TILE).sortWithinPartitions(*_TILE, "block")
    return stage_table(
        map_batches(tiles, link_nodes, "node long, root long, links long")
    )


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_tile_start = _run_offsets(batch, _TILE)[-2]
        if last_tile_start:
            yield batch.slice(0, last_tile_start)
        pending = batch.slice(last_tile_start)
    if pending is not None:
        yield pending


def _run_offsets(rows: pa.RecordBatch, key_cols: tuple[str, ...]) -> np.ndarray:
    key_changed = np.any(
        [np.diff(rows[name].to_numpy()) != 0 for name in key_cols], axis=0
    )
    return np.flatnonzero(np.concatenate([[True], key_changed, [True]]))


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find trees in place. Paths are fully compressed before and after."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
