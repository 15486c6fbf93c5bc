"""Exact token counts from a compiled tokenizer, without materialising the tokens.

Text is split into fixed-length chunks regardless of word boundaries, and all chunks in a batch run
through the transducer in lockstep. Each yields a transition map from its possible entry states to
an exit state and an emitted token count. A parallel prefix scan composes the maps (Ladner and
Fischer, 1980).

Very long texts are first split into sections, which are distributed across tasks. Whitespace resets
the transducer, so sections split on it have constant maps, and Spark can simply sum their counts.
"""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.batches import sizes_to_offsets, slice_text_batches
from caseload.llm.corpus import DOCUMENT_KEY, select_keyed_texts, repeat_rows
from caseload.llm.encoding import broadcast_tokenizer
from caseload.llm.symbols import SymbolReader
from caseload.llm.transducer import PADDING, START, WORD_END, Transducer, Vocabulary
from caseload.llm.workers import Batches, map_batches

CHUNK_SYMBOLS = 64
# Workers clear their compiled states above this limit to bound memory usage.
_KEPT_STATES = 200_000
_SLICE_BYTES = 1 << 20


def count_tokens(
    docs: DataFrame, tokenizer_path: str, section_size: int = 1 << 16
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row's full ``text``.

    Counts match the ``tokenizers`` library without added special tokens; a special token string
    within a text counts as one token. Raises ``ValueError`` unless the file defines a lowercasing
    BPE tokenizer with an end-of-word suffix. Null text is treated as empty. Null ids, duplicate ids
    and duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    SymbolReader(json.loads(definition.value))
    docs = select_keyed_texts(docs).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    is_long = F.col("n_bytes") > section_size
    short_doc_counts = _replace_text_with_token_count(
        docs.filter(~is_long).drop("text_hash"), definition
    )

    section_pattern = F.lit(rf"(?s).{{1,{section_size}}}+\S*+")
    sections = docs.filter(is_long).select(
        *DOCUMENT_KEY,
        "n_bytes",
        F.posexplode(F.regexp_extract_all("text", section_pattern, 0)).alias(
            "section", "text"
        ),
    )
    long_doc_counts = (
        _replace_text_with_token_count(
            sections.repartition(*DOCUMENT_KEY, "section"), definition
        )
        .groupBy(*DOCUMENT_KEY, "n_bytes")
        .agg(
            F.sum("n_tokens").alias("total"),
            F.count_if(F.col("section") == 0).alias("copies"),
        )
        .selectExpr("doc_id", "n_bytes", "total DIV copies AS n_tokens", "copies")
    )
    return short_doc_counts.unionByName(
        repeat_rows(long_doc_counts, "copies").drop("copy")
    )


class TokenCounter:
    """Counts tokens using a tokenizer compiled to a transducer."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self._reader = SymbolReader(spec)
        self._transducer = Transducer(Vocabulary(spec["model"]))

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        if self._transducer.n_states > _KEPT_STATES:
            self._transducer.forget()
        symbols, offsets, special_counts = self._reader.read(texts)
        if not len(symbols):
            return special_counts
        padding = -np.diff(offsets) % CHUNK_SYMBOLS
        chunks = np.insert(symbols, np.repeat(offsets[1:], padding), PADDING)
        exits, emitted = _state_maps(
            self._transducer, chunks.reshape(-1, CHUNK_SYMBOLS)
        )
        token_offsets = np.append(0, compose_prefixes(exits, emitted)[1][:, 0])
        return (
            np.diff(
                token_offsets[(offsets + sizes_to_offsets(padding)) // CHUNK_SYMBOLS]
            )
            + special_counts
        )


def compose_prefixes(
    exits: np.ndarray, emitted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose the chunks' transition maps with an inclusive prefix scan, using recursive doubling.

    Given entry state ``s``, chunk ``c`` emits ``emitted[c, s]`` tokens and the next chunk starts in
    state ``exits[c, s]``. State indices are local to each chunk.
    """
    exits = exits.copy()
    emitted = emitted.copy()
    stride = 1
    while stride < len(exits):
        entry_slots = exits[:-stride]
        emitted[stride:] = emitted[:-stride] + np.take_along_axis(
            emitted[stride:], entry_slots, 1
        )
        exits[stride:] = np.take_along_axis(exits[stride:], entry_slots, 1)
        stride *= 2
    return exits, emitted


def _state_maps(
    transducer: Transducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build each chunk's transition map over all exit states of the preceding chunk."""
    # All entry states converge at a chunk's first word end, so only its head depends on them.
    is_word_end = chunks >= WORD_END
    has_reset = is_word_end.any(axis=1)
    head_lengths = np.where(has_reset, is_word_end.argmax(axis=1) + 1, CHUNK_SYMBOLS)
    in_head = np.arange(CHUNK_SYMBOLS) < head_lengths[:, None]
    heads = np.where(in_head, chunks, PADDING)
    bodies = np.where(in_head, PADDING, chunks)
    body_exits, body_counts = transducer.run(np.full(len(chunks), START), bodies)

    entries = np.append(START, body_exits)[:, None]
    exits, emitted = np.zeros_like(entries), np.zeros_like(entries)
    rows = np.arange(len(chunks))
    slots = np.zeros(len(chunks), np.int64)
    while len(rows):
        states, counts = transducer.run(
            entries[rows, slots], heads[rows, : head_lengths[rows].max()]
        )
        states = np.where(has_reset[rows], body_exits[rows], states)
        matches = entries[rows + 1] == states[:, None]
        is_new = ~matches.any(axis=1)
        targets = np.where(
            is_new, (entries[rows + 1] >= 0).sum(axis=1), matches.argmax(axis=1)
        )
        exits[rows, slots], emitted[rows, slots] = targets, counts + body_counts[rows]
        if targets.max() == entries.shape[1]:
            entries = np.pad(entries, [(0, 0), (0, 1)], constant_values=-1)
            exits, emitted = (
                np.pad(table, [(0, 0), (0, 1)]) for table in (exits, emitted)
            )
        rows, slots = rows[is_new] + 1, targets[is_new]
        entries[rows, slots] = states[is_new]
    return exits[:-1], emitted[:-1]


@lru_cache(maxsize=1)
def _get_worker_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def _replace_text_with_token_count(rows: DataFrame, definition: Broadcast) -> DataFrame:
    """Replace the ``text`` column with ``n_tokens``."""

    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            counts = _get_worker_counter(definition.value).count(
                batch["text"].to_pylist()
            )
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))

    schema = rows.drop("text").withColumn("n_tokens", F.lit(None).cast("long")).schema
    return map_batches(rows, count_batch_tokens, schema)
