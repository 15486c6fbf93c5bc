"""Text templates: word n-grams with numbers, units and names replaced by typed placeholders."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caseload.llm.batches import sizes_to_offsets, offsets_to_parent_indices
from caseload.llm.words import Words, window_hashes

LITERAL, NUMBER, UNIT, NAME = range(4)

# Numbers written as words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()

# Units of length, mass, volume, time, money, etc. Matched only after a number, with an optional "s".
_UNITS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches ft foot feet yard mile
    mg g kg milligram gram kilogram ton tonne oz ounce lb pound
    ml l milliliter liter millilitre litre cup pint quart gallon
    sec second min minute h hr hour day week month year
    cent dollar euro yen rupee peso usd eur gbp
    percent degree mph kph watt volt joule calorie byte kb mb gb
""".split()

# Common sentence-initial words, which are not treated as names even when capitalised.
_OPENERS = """
    a after all an and are as at before but by calculate can compute consider did do does each every
    find for from given he her his how i if in is it its let of on she so solve suppose that the
    their then there these they this to we what when where which while who why with you
""".split()

# Templates with fewer literal words, such as table rows, are too generic to identify a source.
_MIN_LITERALS = 3


class Template:
    """The words in a batch of texts, each tagged as a literal, number, unit or name.

    Each word is one template term, except that multi-word numbers such as 3/4, 2 million or
    twenty-five are collapsed into a single term.
    """

    def __init__(self, texts: pa.Array):
        self._words = words = Words(texts)

        def is_in(values: list[str]) -> np.ndarray:
            return pc.is_in(words.lowered, pa.array(values)).to_numpy(
                zero_copy_only=False
            )

        starts_with_digit = pc.utf8_is_numeric(
            pc.utf8_slice_codeunits(words.vocabulary, 0, 1)
        )
        is_number = starts_with_digit.to_numpy(zero_copy_only=False) | is_in(
            _NUMBER_WORDS
        )
        is_capitalised = pc.utf8_is_title(words.vocabulary).to_numpy(
            zero_copy_only=False
        )
        is_name = is_capitalised & ~is_in(_OPENERS)
        is_unit = is_in(_UNITS + [unit + "s" for unit in _UNITS])

        kinds = np.select([is_number, is_name], [NUMBER, NAME], LITERAL).astype(np.int8)
        self._kinds = kinds.take(words.codes)
        after_number = np.setdiff1d(
            np.flatnonzero(self._kinds == NUMBER) + 1, words.offsets
        )
        self._kinds[after_number[is_unit[words.codes[after_number]]]] = UNIT

        number_continuations = after_number[self._kinds[after_number] == NUMBER]
        self._term_cuts = np.delete(
            np.arange(len(self._kinds) + 1), number_continuations
        )

        self._literal = words.hashes()
        placeholders = np.arange(4, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        canonical = np.where(self._kinds, placeholders.take(self._kinds), self._literal)
        self._canonical = np.delete(canonical, number_continuations)

    def windows(
        self, width: int, wanted: np.ndarray | None
    ) -> Iterator[pa.RecordBatch]:
        """Yield each text's sliding windows verbatim and, where different, in template form.

        ``wanted`` is an optional bitmap filter whose size in bits is a power of two. If given, only
        windows whose hash prefix indexes a set bit are returned. ``row`` is the index of the text.
        ``position`` is the window's offset in words and ``term`` its offset in terms.
        ``full_width`` is the width at which a window would span the entire text.
        """
        word_offsets = self._words.offsets
        term_offsets = self._term_cuts.searchsorted(word_offsets)
        for is_template, hashes in enumerate((self._literal, self._canonical)):
            boundaries = self._term_cuts if is_template else np.arange(len(hashes) + 1)
            offsets = term_offsets if is_template else word_offsets
            windows = window_hashes(hashes, width)
            starts = (
                np.arange(len(windows))
                if wanted is None
                else _probe_bitmap(wanted, windows)
            )
            rows = offsets.searchsorted(starts, "right") - 1
            kinds = self._kinds[boundaries[starts[:, None] + np.arange(width)]]
            is_valid = starts + width <= offsets[rows + 1]
            if is_template:
                n_literals = (kinds == LITERAL).sum(axis=1)
                is_valid &= (n_literals >= _MIN_LITERALS) & (n_literals < width)
            else:
                # A verbatim window may split a multi-word number, so only templates get number slots.
                kinds[kinds == NUMBER] = LITERAL

            starts = starts[is_valid]
            rows = rows[is_valid]
            kinds = kinds[is_valid]
            indices = (starts[:, None] + np.arange(width)).ravel()
            words = self._spelled(boundaries[indices], boundaries[indices + 1])
            terms = self._term_cuts.searchsorted(boundaries[starts], "right") - 1
            list_offsets = np.arange(len(starts) + 1) * width
            yield pa.record_batch(
                {
                    "row": rows,
                    "window": windows[starts].view(np.int64),
                    "position": boundaries[starts] - word_offsets[rows],
                    "term": terms - term_offsets[rows],
                    "n_words": word_offsets[rows + 1] - word_offsets[rows],
                    "full_width": offsets[rows + 1] - offsets[rows],
                    "words": pa.ListArray.from_arrays(list_offsets, words),
                    "kinds": pa.ListArray.from_arrays(list_offsets, kinds.ravel()),
                }
            )

    def _spelled(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the lowercased words in each range, joined by spaces."""
        offsets = sizes_to_offsets(stops - starts)
        range_ids = offsets_to_parent_indices(offsets)
        positions = starts[range_ids] + np.arange(len(range_ids)) - offsets[range_ids]
        words = self._words.lowered.take(self._words.codes[positions])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, words), pa.scalar(" ", words.type)
        )


def _probe_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = (hashes >> 64 - (8 * len(bitmap) - 1).bit_length()).view(np.int64)
    candidates = np.flatnonzero(bitmap.take(bits >> 3))
    return candidates[bitmap[bits[candidates] >> 3] >> (bits[candidates] & 7) & 1 == 1]
