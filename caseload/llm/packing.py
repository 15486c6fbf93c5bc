"""Pack documents into training sequences using cutting-stock patterns.

Each document fills as many full sequences as possible, and those token ids are never shuffled. Only
the remainder needs packing. Patterns are planned from the histogram of remainder lengths, and the
*r*-th remainder of a given length is assigned to the *r*-th pattern slot for that length.
"""

from collections.abc import Mapping
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseload.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    slice_text_batches,
)
from caseload.llm.corpus import select_texts
from caseload.llm.cutting_stock import Pattern, plan_patterns
from caseload.llm.encoding import ID_BYTES, broadcast_tokenizer, worker_encoder
from caseload.llm.shards import shard_totals, with_shard_start
from caseload.llm.workers import Batches, map_batches
from caseload.sources.scratch import materialize

_PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "ids",
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 1024,
    max_padding_ratio: float = 0.05,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id``, and assign each token to exactly one piece.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` (both contiguous from 0), and ``ids`` as
    little-endian unsigned 32-bit integers. If a pattern would leave more than ``max_padding_ratio``
    of a sequence empty, its copies are concatenated and split again at sequence boundaries. A
    ratio of 1 disables this.

    A null or empty text produces only the EOS token. Every row is packed, including rows with null
    or duplicate ids, and ranking ties are broken by content. Other columns are ignored, and empty
    input produces empty output.
    """
    pieces = materialize(
        _tokenize_and_split(select_texts(docs), tokenizer_path, eos_id, capacity)
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    n_full_sequences = histogram.pop(capacity, 0)

    full_pieces = pieces.filter(F.col("length") == capacity)
    full_pieces = with_shard_start(
        full_pieces, shard_totals(full_pieces, F.lit(1))
    ).withColumns(
        {
            "sequence_id": F.col("shard_start") + F.col("whole_before"),
            "offset": F.lit(0),
        }
    )

    patterns = plan_patterns(histogram, capacity)
    placements = _pattern_placements(
        docs.sparkSession, patterns, n_full_sequences, capacity, max_padding_ratio
    )
    remainders = _rank_remainders(pieces.filter(F.col("length") < capacity), histogram)
    # Safe to broadcast: with only a few patterns per length, the capacity bounds the table size.
    remainders = remainders.join(F.broadcast(placements), "length").filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    slot_index = "(rank - first_rank)"
    position = F.expr(
        f"origin + {slot_index} DIV per_copy * stride + {slot_index} % per_copy * length"
    )
    remainders = _split_at_sequence_boundaries(
        remainders.withColumn("position", position), capacity
    )
    return full_pieces.select(*_PIECE_COLUMNS).unionByName(
        remainders.select(*_PIECE_COLUMNS)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``piece_offsets`` and padded ``ids``. A sequence is
    padded to the capacity unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        F.rpad(ids, (padded_length * ID_BYTES).cast("int"), padding).alias("ids"),
    )


def _tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document and split it into pieces of ``capacity`` tokens plus any remainder."""
    tokenizer_spec = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Batches) -> Batches:
        n_full_pieces = 0
        for batch in slice_text_batches(batches):
            ids, offsets = worker_encoder(tokenizer_spec.value).encode(
                batch["text"], eos_id
            )
            doc_tokens = np.diff(offsets)
            piece_offsets = sizes_to_offsets(-(-doc_tokens // capacity))
            doc_indices = offsets_to_parent_indices(piece_offsets)
            starts = (
                np.arange(len(doc_indices)) - piece_offsets[doc_indices]
            ) * capacity
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            full_piece_offsets = n_full_pieces + sizes_to_offsets(lengths == capacity)
            n_full_pieces = full_piece_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "whole_before": full_piece_offsets[:-1],
                    "ids": to_binary_array(ids, sizes_to_offsets(lengths)),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, whole_before long, ids binary"
    return map_batches(docs, tokenize_batches, schema).withColumn(
        "shard", F.spark_partition_id()
    )


def _rank_remainders(remainders: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Assign a zero-based ``rank`` to the remainders of each length.

    The *n* remainders of a length are salted into sqrt(n) groups to keep window partitions small.
    """
    group_counts = [(length, isqrt(count)) for length, count in histogram.items()]
    group_counts = _create_small_df(
        remainders.sparkSession, group_counts, "length", "groups"
    )
    remainders = remainders.join(F.broadcast(group_counts), "length").withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "ids"), F.col("groups"))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("group"))
    group_offsets = remainders.groupBy("length", "group").count()
    group_offsets = group_offsets.select(
        "length", "group", (running_total - F.col("count")).alias("earlier")
    )
    group_window = Window.partitionBy("length", "group").orderBy(
        "doc_id", "start", "ids"
    )
    return remainders.join(group_offsets, ["length", "group"]).withColumn(
        "rank", F.col("earlier") + F.row_number().over(group_window) - 1
    )


def _pattern_placements(
    spark: SparkSession,
    patterns: list[Pattern],
    first_sequence_id: int,
    capacity: int,
    max_padding_ratio: float,
) -> DataFrame:
    """Return the rank range and global token positions for each piece length in each pattern."""

    def exceeds_max_padding(pattern: Pattern) -> bool:
        return capacity - pattern.used > max_padding_ratio * capacity

    placements = []
    next_rank = {}
    origin = first_sequence_id * capacity
    for pattern in sorted(patterns, key=exceeds_max_padding):
        stride = pattern.used if exceeds_max_padding(pattern) else capacity
        offset = 0
        for length, count in pattern.pieces:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + count * pattern.copies
            placements.append(
                (
                    length,
                    first_rank,
                    next_rank[length] - 1,
                    count,
                    origin + offset,
                    stride,
                )
            )
            offset += length * count
        origin += stride * pattern.copies
    column_names = ("length", "first_rank", "last_rank", "per_copy", "origin", "stride")
    return _create_small_df(spark, placements, *column_names)


def _split_at_sequence_boundaries(remainders: DataFrame, capacity: int) -> DataFrame:
    position = F.col("position")
    end = F.col("position") + F.col("length")
    sequence_ids = F.expr(
        f"sequence(position DIV {capacity}, (position + length - 1) DIV {capacity})"
    )
    sequence_start = F.col("sequence_id") * capacity
    piece_start = F.greatest(position, sequence_start)
    length = F.least(end, sequence_start + capacity) - piece_start
    return remainders.withColumn("sequence_id", F.explode(sequence_ids)).withColumns(
        {
            "start": F.col("start") + piece_start - position,
            "length": length,
            "offset": piece_start - sequence_start,
            "ids": F.substring(
                "ids", (piece_start - position) * ID_BYTES + 1, length * ID_BYTES
            ),
        }
    )


def _create_small_df(
    spark: SparkSession, rows: list[tuple[int, ...]], *column_names: str
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(dict(zip(column_names, columns))))
