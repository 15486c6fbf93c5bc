"""Encode text with the ``tokenizers`` library, caching the token ids of each distinct word.

Texts are split only at boundaries where the pre-tokenizer is guaranteed to split, so concatenating
the ids of the pieces gives the ids of the full text. Tokenizers with an unrecognised pre-tokenizer
receive unsplit texts.
"""

import json
import os
import re
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from caseload.llm.batches import to_binary_array, flatten_bytes

ID_BYTES = 4

# Preprocessing config for tokenizers with end-of-word suffixes, in tokenizer JSON format.
WORD_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
WORD_PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
}
# Preprocessing config for byte-level tokenizers, which have no normalizer.
BYTE_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}

# Map each byte to its vocabulary character: itself if printable, else a code point from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_TO_UNICODE = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(0x100 + index)
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}

# Both tokenizer types treat a match as a single word, so it can be passed directly to the model.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Per-worker limits on cache size and cached piece length. Uncached pieces are re-encoded.
_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_CHARS = 32


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's contents so that executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Text encoder that does not add special tokens, truncate or pad."""

    def __init__(self, definition: str):
        self._cuts_words = _has_known_pre_tokenizer(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._normalizes = self._tokenizer.normalizer is not None
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = (
            _word_boundary_mask(data)
            if self._cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        encoded_pieces = [
            self._remembered.get(piece) or self._encode_piece(piece)
            for piece in pieces.dictionary.to_numpy(zero_copy_only=False)
        ]
        id_bytes, piece_offsets = flatten_bytes(
            pa.array(encoded_pieces, pa.binary()).take(pieces.indices)
        )
        offsets = piece_offsets[np.searchsorted(boundaries, text_offsets)] // ID_BYTES
        ids = np.insert(id_bytes.view(np.uint32), offsets[1:], end_id)
        return ids, offsets + np.arange(len(offsets))

    def _encode_piece(self, piece: str) -> bytes:
        if self._cuts_words and _PLAIN_WORD.fullmatch(piece):
            word = piece.lstrip().lower() if self._normalizes else piece
            vocab_chars = word.encode().decode("latin-1").translate(BYTE_TO_UNICODE)
            ids = [token.id for token in self._model.tokenize(vocab_chars)]
        else:
            ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        encoded = array("I", ids).tobytes()
        if (
            len(piece) <= _MAX_CACHED_PIECE_CHARS
            and len(self._remembered) < _MAX_CACHED_PIECES
        ):
            self._remembered[piece] = encoded
        return encoded


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the Python worker's encoder, cached across tasks. It uses one core, like each task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _has_known_pre_tokenizer(spec: dict) -> bool:
    steps = (spec["normalizer"], spec["pre_tokenizer"])
    spans_boundary = any(
        token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
        for token in spec["added_tokens"]
    )
    return (
        steps in [(WORD_NORMALIZER, WORD_PRE_TOKENIZER), (None, BYTE_PRE_TOKENIZER)]
        and not spans_boundary
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark where whitespace follows non-whitespace, or ``.`` or ``,`` follows an ASCII letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    prev2 = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    # No two-byte UTF-8 character from U+00C0 up is whitespace.
    after_visible = (prev > 0x20) & (prev < 0x7F) | (prev2 >= 0xC3) & (prev2 <= 0xDF)
    after_letter = (prev | 0x20) - np.uint8(ord("a")) < 26
    is_whitespace = (current == ord(" ")) | (current == ord("\n"))
    is_punctuation = (current == ord(".")) | (current == ord(","))
    is_boundary[2:-1] = after_visible & is_whitespace | after_letter & is_punctuation
    return is_boundary
