"""Read WARC archives in parallel byte ranges by verifying the chain of record boundaries.

A payload can contain arbitrary bytes, including entire records, so a record boundary cannot be
identified from the bytes at an offset alone. It must be reached by following record lengths from
the start of the file.

1. Each task finds the candidate records in its split and their successors, then uses pointer
   jumping to find where each candidate's chain exits the split.
2. Spark applies pointer doubling to the remaining pointers (at most one per split on the valid
   chain) to find all offsets reachable from offset 0.
3. Each task reads its split starting at the verified offset.
"""

from contextlib import closing
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from caseload.llm.batches import SLICE_BYTES
from caseload.llm.warc_records import Archive
from caseload.llm.workers import Batches, map_batches
from caseload.sources.scratch import materialize

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.string(),
        "payload": pa.binary(),
    }
)
_RECORDS_PER_BATCH = 2048


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 16 << 20, strict: bool = True
) -> DataFrame:
    """Read WARC records as ``file``, ``offset``, ``fields``, ``http_header`` and ``payload``.

    ``fields`` maps lowercase WARC header names to their values. Files may be uncompressed or have
    one gzip member per record; empty files yield no records. A malformed record fails the read if
    ``strict`` is true. Otherwise, only the records preceding it in that file are returned.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    files = files.select(F.col("_metadata.file_path").alias("file"), "length")
    split_count = F.ceil(F.col("length") / split_bytes)
    n_splits, max_splits = (
        n or 1 for n in files.agg(F.sum(split_count), F.max(split_count)).first()
    )

    def to_splits(offsets: DataFrame) -> DataFrame:
        stop_expr = (
            f"least((offset DIV {split_bytes} + 1) * {split_bytes}, length) AS stop"
        )
        return offsets.selectExpr("*", stop_expr).repartition(
            n_splits, "file", "offset"
        )

    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes)))
    schema = "file string, offset long, successor long, exit long"
    candidates = map_batches(
        to_splits(files.withColumn("offset", starts)), _scan_candidate_records, schema
    )
    aligned_splits = to_splits(
        _resolve_split_boundaries(files, materialize(candidates), max_splits)
    )
    return map_batches(
        aligned_splits,
        partial(_read_records, strict=strict),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _scan_candidate_records(splits: Batches) -> Batches:
    """Yield all parseable candidates. ``exit`` is null if the chain breaks within the split."""
    for split in (split for batch in splits for split in batch.to_pylist()):
        with closing(Archive(split["file"])) as archive:
            candidates = [
                (offset, record.successor)
                for offset in archive.magic_offsets(split["offset"], split["stop"])
                if (record := archive.record_at(offset, with_block=False))
            ]
        if not candidates:
            continue
        offsets, successors = np.array(candidates).T
        next_idx = np.minimum(offsets.searchsorted(successors), len(candidates) - 1)
        tail_idx = np.where(
            offsets[next_idx] == successors, next_idx, np.arange(len(candidates))
        )
        for _ in range(len(candidates).bit_length()):
            tail_idx = tail_idx[tail_idx]
        yield pa.record_batch(
            {
                "file": pa.repeat(split["file"], len(candidates)),
                "offset": offsets,
                "successor": successors,
                "exit": pa.array(
                    successors[tail_idx], mask=successors[tail_idx] < split["stop"]
                ),
            }
        )


def _resolve_split_boundaries(
    files: DataFrame, candidates: DataFrame, max_splits: int
) -> DataFrame:
    """Return each split's first verified record boundary as ``file``, ``length`` and ``offset``."""
    join_keys = ["file", "offset"]
    reachable = files.withColumn("offset", F.lit(0).cast("long"))
    jumps = candidates.where("exit IS NOT NULL").select(*join_keys, "exit")
    entry_points = (
        jumps.select("file", "exit")
        .union(reachable.select(*join_keys))
        .distinct()
        .toDF(*join_keys)
    )
    jumps = jumps.join(entry_points, join_keys, "left_semi")
    for _ in range((max_splits - 1).bit_length()):
        jumps = materialize(jumps)
        frontier = reachable.join(jumps, join_keys).selectExpr(
            "file", "length", "exit AS offset"
        )
        reachable = materialize(reachable.union(frontier.where("offset < length")))
        jumps = jumps.toDF("file", "origin", "offset").join(jumps, join_keys)
        jumps = jumps.selectExpr("file", "origin AS offset", "exit")
    return reachable


def _read_records(splits: Batches, strict: bool) -> Batches:
    for split in (split for batch in splits for split in batch.to_pylist()):
        file = split["file"]
        offset = split["offset"]
        rows = []
        buffered_bytes = 0
        with closing(Archive(file)) as archive:
            while offset < split["stop"] and (
                record := archive.record_at(offset, with_block=True)
            ):
                values = (file, offset, record.fields, *record.split_http())
                rows.append(dict(zip(_RECORD_SCHEMA.names, values)))
                offset, buffered_bytes = record.successor, buffered_bytes + len(
                    record.block
                )
                if buffered_bytes >= SLICE_BYTES or len(rows) == _RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        if strict and offset < split["stop"]:
            raise ValueError(f"{file} has no well-formed record at offset {offset}.")
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
