"""Byte-pair encoding (BPE) as a deterministic transducer whose transitions count emitted tokens.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text (Berglund, Martens and van der Merwe, 2024). An automaton can therefore track
candidates for the current token and keep only those that may follow the previous one. Subset
construction makes this deterministic: a state is the set of active candidates, each with a pending
token count, and a transition emits the minimum of those counts. Real text reaches few of the
possible states, so transitions are compiled lazily on first use.
"""

from bisect import bisect_left
from collections import defaultdict
from functools import lru_cache
from math import inf

import numpy as np

from caseload.llm.encoding import BYTE_TO_UNICODE

# Input symbols are bytes, word-final bytes offset by WORD_END, and PADDING, which is a no-op.
WORD_END = 256
PADDING = 512
START = 0

# Candidates for the current token: (first token index, symbols consumed, candidate bitmask).
# If no symbols are consumed, the first field is the previous token, or -1 at the start of a word.
Guess = tuple[int, int, int]

_SYMBOL_BITS, _COUNT_BITS, _VALUE_BITS = 10, 8, 30
_HASH_MULTIPLIER = 0x61C88647


class Vocabulary:
    """BPE tokens in lexicographic order, with the rules for which tokens may be adjacent."""

    def __init__(self, model: dict):
        spellings, suffix = {}, model["end_of_word_suffix"]
        for byte, char in BYTE_TO_UNICODE.items():
            spellings |= {char: chr(byte), f"{char}{suffix}": chr(byte + WORD_END)}
        if not spellings.keys() <= model["vocab"].keys():
            raise ValueError(
                "The vocabulary must hold every byte, with and without a word end."
            )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        for left, right in merges:
            if (
                left not in spellings
                or right not in spellings
                or left + right in spellings
            ):
                raise ValueError(
                    "Each merge must make a new token from two earlier ones."
                )
            spellings[left + right] = spellings[left] + spellings[right]
        token_index = {
            token: i for i, token in enumerate(sorted(spellings, key=spellings.get))
        }
        self._spellings = sorted(spellings.values())

        # Process merges in reverse: extensions[t] is a bitmask of the tokens that later merges build
        # with t as their prefix. A merge (a, t) consumes t first, so none of them may follow a.
        extensions = [1] * len(token_index)
        self._right_part = [None] * len(token_index)
        self._merges = defaultdict(list)
        for rank, (left, right) in reversed(list(enumerate(merges))):
            left, right, merged = (
                token_index[left],
                token_index[right],
                token_index[left + right],
            )
            extensions[left] |= extensions[merged] << (merged - left)
            self._right_part[merged] = (right, rank)
            self._merges[left, self._spellings[right][0]].append(
                (rank, right, extensions[right])
            )
        self.advance = lru_cache(maxsize=1 << 16)(self._advance)

    def _advance(self, guess: Guess, symbol: int) -> tuple[int | None, Guess | None]:
        """Return the token completed by ``symbol`` and the longer candidates. Either may be None."""
        first, depth, mask = guess
        prefix = self._spellings[first][:depth] + chr(symbol)
        low = bisect_left(self._spellings, prefix)
        high = bisect_left(self._spellings, prefix + chr(PADDING), low)
        if depth == 0:
            mask = ~self._barred_after(first, prefix, low)
        else:
            mask = mask >> (low - first) if low >= first else mask << (first - low)
        mask &= (1 << (high - low)) - 1

        completed = low if mask & 1 and self._spellings[low] == prefix else None
        mask -= completed is not None
        return completed, (low, depth + 1, mask) if mask else None

    def _barred_after(self, token: int, first_symbol: str, low: int) -> int:
        """Return a bitmask of the tokens starting with ``first_symbol`` that cannot follow ``token``.

        These tokens would merge with a suffix of ``token``. Bit 0 corresponds to index ``low``.
        """
        disallowed = 0
        suffix = (token, inf) if token >= 0 else None
        while suffix:
            suffix_token, merge_rank = suffix
            for rank, right, extensions in self._merges.get(
                (suffix_token, first_symbol), ()
            ):
                if rank < merge_rank:
                    disallowed |= extensions << (right - low)
            suffix = self._right_part[suffix_token]
        return disallowed


class Transducer:
    """Lazily compiled transitions, cached in a hash table that supports vectorised lookups."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        """Clear all compiled states and transitions, invalidating existing state ids."""
        self._states = [((-1, 0, 0), 0)]
        self._numbers = {self._states[START]: START}
        self._table, self._transitions = np.full(1 << 16, -1), 0

    @property
    def n_states(self) -> int:
        return len(self._states)

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of symbols from its start state and return final states and token counts."""
        if len(states) < 8:
            runs = map(self._run_one, states.tolist(), symbols.tolist())
            return tuple(np.array(list(runs), np.int64).reshape(-1, 2).T)
        emitted = np.zeros(len(states), np.int64)
        for column in np.ascontiguousarray(symbols.T):
            states, count = _unpack(self._entries(states << _SYMBOL_BITS | column))
            emitted += count
        return states, emitted

    def _run_one(self, state: int, symbols: list[int]) -> tuple[int, int]:
        emitted = 0
        for symbol in symbols:
            state, count = _unpack(self._entry(state << _SYMBOL_BITS | symbol))
            emitted += count
        return state, emitted

    def _entries(self, keys: np.ndarray) -> np.ndarray:
        slots = self._home(keys)
        entries = self._table.take(slots)
        probing = misses = np.flatnonzero(entries >> _VALUE_BITS != keys)
        while (probing := probing[entries[probing] >= 0]).size:
            slots[probing] += 1
            entries[probing] = self._table.take(slots[probing], mode="wrap")
            probing = probing[entries[probing] >> _VALUE_BITS != keys[probing]]
        uncached = misses[entries[misses] < 0]
        entries[uncached] = list(map(self._entry, keys[uncached].tolist()))
        return entries

    def _entry(self, key: int) -> int:
        slot = self._slot(key)
        if (entry := self._table.item(slot)) < 0:
            target, emitted = self._compile(*divmod(key, 1 << _SYMBOL_BITS))
            entry = self._table[slot] = (
                key << _VALUE_BITS | target << _COUNT_BITS | emitted
            )
            self._transitions += 1
            if 3 * self._transitions > len(self._table):
                self._grow()
        return entry

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        if symbol == PADDING:
            return state, 0
        active, fields = [], self._states[state]
        for guess, pending in zip(fields[::2], fields[1::2]):
            completed, next_guess = self._vocabulary.advance(guess, symbol)
            if completed is not None and symbol >= WORD_END:
                return START, pending + 1
            if completed is not None:
                active.append(((completed, 0, 0), pending + 1))
            if next_guess:
                active.append((next_guess, pending))
        emitted = min(pending for _, pending in active)
        target = tuple(
            field
            for guess, pending in sorted(active)
            for field in (guess, pending - emitted)
        )
        if target not in self._numbers:
            self._numbers[target] = len(self._states)
            self._states.append(target)
        return self._numbers[target], emitted

    def _home(self, keys):
        return keys * _HASH_MULTIPLIER >> 20 & len(self._table) - 1

    def _slot(self, key: int) -> int:
        slot = self._home(key)
        while (entry := self._table.item(slot)) >= 0 and entry >> _VALUE_BITS != key:
            slot = (slot + 1) % len(self._table)
        return slot

    def _grow(self) -> None:
        entries = self._table[self._table >= 0]
        self._table = np.full(4 * len(self._table), -1)
        for entry in map(int, entries):
            self._table[self._slot(entry >> _VALUE_BITS)] = entry


def _unpack(entries):
    """Unpack hash table entries into target states and emitted token counts."""
    return (entries & (1 << _VALUE_BITS) - 1) >> _COUNT_BITS, entries & (
        1 << _COUNT_BITS
    ) - 1
