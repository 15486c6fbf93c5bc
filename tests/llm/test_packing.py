import random
from collections import Counter, defaultdict
from itertools import accumulate
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caseload.llm.cutting_stock import plan_patterns, solve_relaxation
from caseload.llm.encoding import resolve_tokenizer_path
from caseload.llm.packing import assemble_sequences, pack_documents
from caseload.llm.queries import BYTE_TOKENIZER
from tests.llm.samples import make_df, make_edge_case_documents


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 9) | st.integers(1, 10**11)))
def test_patterns_cover_histogram_exactly(histogram):
    packed_counts = Counter()
    for pattern in plan_patterns(histogram, 50):
        assert pattern.used <= 50
        packed_counts.update(
            {length: count * pattern.copies for length, count in pattern.pieces}
        )
    assert packed_counts == histogram


def test_lp_relaxation_reaches_textbook_optimum():
    lengths = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    basis, usage = solve_relaxation(lengths, demand, 100, gap=0, max_pricings=20)
    assert usage.sum() == pytest.approx(452.25) and usage @ basis == pytest.approx(
        demand
    )


def test_column_generation_outperforms_greedy_packing():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert sum(p.copies for p in plan_patterns(histogram, 100, max_pricings=0)) == 1100
    assert sum(p.copies for p in plan_patterns(histogram, 100)) == 900


def sequence_lengths(pieces, rows, capacity):
    """Assert that every token is packed exactly once with no gaps, and return the sequence lengths."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    expected = Counter()
    actual = Counter()
    sequences = defaultdict(list)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "").ids + [0]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert len(ids) == piece.length > 0
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert actual == expected and sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return [sum(length for _, length in sequences[n]) for n in range(len(sequences))]


def test_edge_case_documents_are_packed_densely_and_assembled(spark):
    rows = make_edge_case_documents(random.Random(4), 300)
    pieces_df = pack_documents(
        make_df(spark, rows), resolve_tokenizer_path(BYTE_TOKENIZER), 0, capacity=256
    )
    pieces = pieces_df.collect()
    lengths = sequence_lengths(pieces, rows, 256)
    assert sum(lengths) >= 0.99 * 256 * len(lengths)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df, 9, 256).collect()
    }
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    for sequence_id, length in enumerate(lengths):
        padding = [] if length.bit_count() == 1 else [9] * (256 - length)
        assert (
            np.frombuffer(sequences[sequence_id].ids, "<u4")[length:].tolist()
            == padding
        )


@pytest.mark.parametrize(
    "max_padding, expected", [(0.05, ceil(300 * 41 / 64)), (1, 300)]
)
def test_splits_equal_length_documents_only_when_padding_exceeds_limit(
    spark, max_padding, expected
):
    rows = [(n, " a" * 40) for n in range(300)]
    pieces_df = pack_documents(
        make_df(spark, rows), resolve_tokenizer_path(BYTE_TOKENIZER), 0, 64, max_padding
    )
    assert len(sequence_lengths(pieces_df.collect(), rows, 64)) == expected


def test_empty_input(spark):
    assert (
        pack_documents(
            make_df(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER), 0
        ).collect()
        == []
    )
