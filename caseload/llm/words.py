"""Vectorized word tokenization for batches of texts.

A word is a run of Unicode letters, marks and digits. A period or comma between two digits is part
of the word, so a number stays a single token.
"""

import unicodedata
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from caseload.llm.batches import (
    to_binary_array,
    flatten_bytes,
    offsets_to_parent_indices,
)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """Dictionary-encoded words for a batch of texts.

    ``codes`` holds every word in order as an index into ``vocabulary``. ``offsets`` marks the
    boundaries between texts in ``codes``.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = flatten_bytes(texts)
        data = np.insert(data, text_offsets, ord(" "))
        in_word = _word_byte_mask(data)
        bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        spans = to_binary_array(data, np.append(bounds, len(data))).view(pa.string())
        words = spans.take(np.arange(0, len(bounds), 2)).dictionary_encode()
        self.vocabulary = words.dictionary
        self.codes = words.indices.to_numpy().astype(np.intp)
        self.offsets = np.searchsorted(
            bounds[::2], text_offsets + np.arange(len(text_offsets))
        )

    @cached_property
    def lowered(self) -> pa.Array:
        """The lowercased vocabulary."""
        return pc.utf8_lower(self.vocabulary)

    def hashes(self) -> np.ndarray:
        """Return a case-insensitive 64-bit hash of each word, in order."""
        vocab_bytes = self.lowered.view(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, vocab_bytes), np.uint64).take(
            self.codes
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct lowercase words and index arrays of distinct (text, word) pairs."""
        lowered = self.lowered.dictionary_encode()
        codes = lowered.indices.to_numpy().take(self.codes)
        pairs = sorted_unique(offsets_to_parent_indices(self.offsets) << 32 | codes)
        return lowered.dictionary, pairs >> 32, pairs & 0xFFFFFFFF


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a hash for each full sliding window of ``window_size`` items."""
    windows = np.zeros(max(len(hashes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        windows += hashes[offset : offset + len(windows)]
        windows *= _MULTIPLIER
    return windows


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which is several times faster than hash-based ``np.unique``."""
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    is_digit = data - np.uint8(ord("0")) < 10
    in_word = is_digit | ((data | 0x20) - np.uint8(ord("a")) < 26)
    in_word[1:-1] |= is_digit[:-2] & is_digit[2:] & (data[1:-1] | 2 == ord("."))

    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    distinct = sorted_unique(code_points)
    is_word_char = np.array(
        [unicodedata.category(chr(cp))[0] in "LMN" for cp in distinct], bool
    )
    byte_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    in_word[non_ascii] = np.repeat(
        is_word_char[distinct.searchsorted(code_points)], byte_lengths
    )
    return in_word
