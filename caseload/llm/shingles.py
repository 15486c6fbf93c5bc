"""Word shingling and MinHash signatures."""

from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from caseload.llm.batches import sizes_to_offsets, offsets_to_parent_indices
from caseload.llm.words import Words, window_hashes

SIGNATURE_SIZE = 128
SAMPLE_BYTES = 2

_EMPTY_BIN = np.iinfo(np.uint64).max


def shingle_hashes(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return case-insensitive 64-bit hashes of each text's shingles of ``shingle_words`` words.

    A text with fewer words, or with only symbols, produces one shingle. A blank text produces none.
    """
    words = Words(texts)
    word_hashes = words.hashes()
    ngram_hashes = window_hashes(word_hashes, shingle_words)
    shingles = []
    for index, (start, stop) in enumerate(pairwise(words.offsets.tolist())):
        if stop - start >= shingle_words:
            shingles.append(ngram_hashes[start : stop - shingle_words + 1])
        else:
            shingle_bytes = (
                word_hashes[start:stop].tobytes()
                or texts[index].as_py().strip().encode()
            )
            shingles.append(
                np.array(
                    [xxh3_64_intdigest(shingle_bytes)] if shingle_bytes else [],
                    np.uint64,
                )
            )
    return shingles


def minhash_signatures(shingles: list[np.ndarray]) -> np.ndarray:
    """Return a MinHash signature of ``SIGNATURE_SIZE`` values for each shingle set.

    The probability that two signatures match at a position is the Jaccard index of their sets.
    One-permutation hashing assigns shingles to bins and keeps the minimum of each. Densification
    fills each empty bin by probing the others in a bin-specific random order (Shrivastava, 2017).
    """
    hashes = np.concatenate(shingles)
    sizes = np.array(list(map(len, shingles)))
    bins = (hashes // np.uint64(2**64 // SIGNATURE_SIZE)).astype(np.intp)
    min_hashes = np.full((len(shingles), SIGNATURE_SIZE), _EMPTY_BIN, np.uint64)
    np.minimum.at(
        min_hashes.ravel(),
        offsets_to_parent_indices(sizes_to_offsets(sizes)) * SIGNATURE_SIZE + bins,
        hashes,
    )

    signatures = min_hashes.copy()
    rows, columns = np.nonzero((min_hashes == _EMPTY_BIN) & (sizes > 0)[:, None])
    for source_bins in _densification_orders():
        if not len(rows):
            break
        fill_values = signatures[rows, columns] = min_hashes[rows, source_bins[columns]]
        rows = rows[fill_values == _EMPTY_BIN]
        columns = columns[fill_values == _EMPTY_BIN]
    return (signatures >> 16).astype(np.uint16)


@cache
def _densification_orders() -> np.ndarray:
    return np.random.RandomState(0).rand(SIGNATURE_SIZE, SIGNATURE_SIZE).argsort(axis=0)
