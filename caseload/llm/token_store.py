"""Token ids stored as Parquet list columns, laid out for selective reads.

A store is a directory with two tables::

    tokens/   one row per document, sorted by doc_id: doc_id, shard, shard_offset, n_tokens, ids
    shards/   one row per token file: its token count and global start offset

Sorting keeps the row group statistics and page indexes selective. A filter on ``doc_id`` or on a
position decodes only the matching pages, and column pruning skips ``ids`` unless it is selected.
``shards`` is written last, so a partially written store cannot be opened.
"""

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm.batches import slice_text_batches
from caseload.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from caseload.llm.encoding import broadcast_tokenizer, worker_encoder
from caseload.llm.shards import shard_totals, with_shard_start
from caseload.llm.workers import Batches, map_batches


@dataclass(frozen=True)
class Layout:
    """Parquet encoding for token ids, and the row group and page sizes that govern data skipping."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "snappy"

    def writer_options(self) -> dict[str, str | int | bool]:
        # With dictionary encoding disabled, Parquet v2 delta-encodes integers.
        version = {"dictionary": "PARQUET_1_0", "delta": "PARQUET_2_0"}[self.encoding]
        return {
            "compression": self.compression,
            "parquet.writer.version": version,
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Document lengths vary too much for the writer to predict when a page or row group fills.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 8,
        }


class TokenStore:
    """A token store on any file system supported by Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._tokens_path = f"{path}/tokens"
        self._shards_path = f"{path}/shards"

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        layout: Layout = Layout(),
    ) -> None:
        """Tokenize each full ``text``, append ``end_id`` and write a new store.

        Null or empty text is stored as just ``end_id``. Null ids sort first. Duplicate rows are
        preserved, and rows sharing an id are ordered by text hash. Other columns are ignored, and
        empty input produces an empty store. An existing store is never overwritten.
        """
        definition = broadcast_tokenizer(self._spark, tokenizer_path)

        def encode_batches(batches: Batches) -> Batches:
            tokens_written = 0
            for batch in slice_text_batches(batches):
                ids, offsets = worker_encoder(definition.value).encode(
                    batch["text"], end_id
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": batch["shard"],
                        "shard_offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pa.ListArray.from_arrays(offsets, ids.view(np.int32)),
                    }
                )
                tokens_written += len(ids)

        sorted_docs = select_keyed_texts(docs).repartitionByRange(*DOCUMENT_KEY)
        sorted_docs = sorted_docs.sortWithinPartitions(*DOCUMENT_KEY)
        sharded_docs = sorted_docs.select(
            "doc_id", F.spark_partition_id().alias("shard"), "text"
        )
        schema = (
            "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"
        )
        tokens = map_batches(sharded_docs, encode_batches, schema)
        tokens.write.options(**layout.writer_options()).parquet(self._tokens_path)
        shard_totals(self._tokens(), F.col("n_tokens")).write.parquet(self._shards_path)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
        return self._positioned(self._tokens())

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the token ids at positions ``[start, stop)``, one row per overlapping document."""
        shard_start = F.col("shard_start")
        offset = F.col("shard_offset")
        overlaps = (shard_start < stop) & (shard_start + F.col("shard_size") > start)
        shard = F.struct("shard", "shard_start")
        first, last = (
            self._shards().filter(overlaps).agg(F.min(shard), F.max(shard)).first()
        )
        if first is None or stop <= start:
            return self.documents().limit(0)

        # Use simple comparisons with literals so the predicates are pushed down to the page indexes.
        in_first = (F.col("shard") == first.shard) & (
            offset <= max(start - first.shard_start, 0)
        )
        first_offset = self._tokens().filter(in_first).agg(F.max(offset)).first()[0]
        overlapping_docs = self._tokens().filter(
            F.col("shard").between(first.shard, last.shard)
            & ((F.col("shard") > first.shard) | (offset >= first_offset))
            & ((F.col("shard") < last.shard) | (offset < stop - last.shard_start))
        )
        slice_start = F.greatest("start", F.lit(start))
        slice_length = (
            F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        )
        return self._positioned(overlapping_docs).select(
            "doc_id",
            slice_start.alias("start"),
            slice_length.alias("n_tokens"),
            F.slice("ids", slice_start - F.col("start") + 1, slice_length).alias("ids"),
        )

    def _positioned(self, tokens: DataFrame) -> DataFrame:
        return with_shard_start(tokens, self._shards()).selectExpr(
            "doc_id", "shard_start + shard_offset AS start", "n_tokens", "ids"
        )

    def _tokens(self) -> DataFrame:
        return self._spark.read.parquet(self._tokens_path)

    def _shards(self) -> DataFrame:
        return self._spark.read.parquet(self._shards_path)
