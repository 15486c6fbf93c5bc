"""Convert text to transducer input: normalised bytes with word-end markers and no whitespace."""

import re
import sys
import unicodedata

import numpy as np
from tokenizers import Regex, normalizers, pre_tokenizers

from caseload.llm.batches import sizes_to_offsets
from caseload.llm.encoding import WORD_NORMALIZER, WORD_PRE_TOKENIZER
from caseload.llm.transducer import WORD_END

_UNSEEN, _SPACE, _LETTER, _DIGIT, _OTHER = range(5)
# Suffixes that form a separate word together with their leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class SymbolReader:
    """Normalises and splits text as the tokenizer does.

    Each character's lowercase form and class are looked up in the ``tokenizers`` library on first
    use and cached, so they follow that library's Unicode version rather than Python's.
    """

    def __init__(self, spec: dict):
        unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
        if (spec["normalizer"], spec["pre_tokenizer"]) != (
            WORD_NORMALIZER,
            WORD_PRE_TOKENIZER,
        ) or any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_options
        ):
            raise ValueError(
                "Only lower-casing tokenizers with word-end marks can be compiled."
            )
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        word_pattern = Regex(WORD_PRE_TOKENIZER["pretokenizers"][0]["pattern"]["Regex"])
        self._split = pre_tokenizers.Split(
            word_pattern, "removed", invert=True
        ).pre_tokenize_str
        self._lower = np.zeros(sys.maxunicode + 1, np.uint32)
        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated symbols, text offsets, and special token count for each text."""
        prepared_texts, special_counts = zip(*map(self._prepare, texts))
        code_points = np.frombuffer(
            "".join(prepared_texts).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        char_classes = self._kinds_of(code_points)
        code_points = self._lower.take(code_points)

        is_non_space = char_classes != _SPACE
        utf8_bytes = np.frombuffer(
            code_points[is_non_space].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        char_offsets = np.flatnonzero(np.append(utf8_bytes & 0xC0 != 0x80, True))
        word_end_indices = np.flatnonzero(
            _word_ends(code_points, char_classes)[is_non_space]
        )
        symbols = utf8_bytes.astype(np.uint16)
        symbols[char_offsets[word_end_indices + 1] - 1] += WORD_END

        text_starts = sizes_to_offsets([len(text) for text in prepared_texts])[:-1]
        non_space_counts = np.add.reduceat(is_non_space, text_starts, dtype=np.int64)
        return (
            symbols,
            char_offsets[sizes_to_offsets(non_space_counts)],
            np.array(special_counts),
        )

    def _prepare(self, text: str) -> tuple[str, int]:
        text, n_special_tokens = self._special.subn(" ", text)
        if not unicodedata.is_normalized("NFC", text):
            text = normalizers.NFC().normalize_str(text)
        # The dotted capital I is the only character that lowercases to two characters.
        return text.replace("İ", "i̇") + " ", n_special_tokens

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(code_points)
        if char_classes.all():
            return char_classes
        for code_point in np.unique(code_points[char_classes == _UNSEEN]).tolist():
            lower = normalizers.Lowercase().normalize_str(chr(code_point))
            word_counts = (len(self._split(lower * 2)), len(self._split("a" + lower)))
            char_class = {
                (0, 1): _SPACE,
                (1, 1): _LETTER,
                (2, 2): _DIGIT,
                (1, 2): _OTHER,
            }[word_counts]
            self._lower[code_point], self._kinds[code_point] = ord(lower), char_class
        return self._kinds.take(code_points)


def _word_ends(code_points: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Return a mask of the last character of each word. The text must end with a space."""
    is_word_end = (char_classes != np.roll(char_classes, -1)) | (char_classes == _DIGIT)
    apostrophes = np.flatnonzero(code_points == ord("'"))
    apostrophes = apostrophes[char_classes[apostrophes - 1] != _OTHER]
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(contraction, 1):
            starts = starts[code_points[starts + offset] == ord(letter)]
        is_word_end[starts], is_word_end[starts + len(contraction)] = False, True
    return is_word_end
