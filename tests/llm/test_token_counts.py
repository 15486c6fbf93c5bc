import random
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caseload.llm import token_counts
from caseload.llm.encoding import resolve_tokenizer_path
from caseload.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from caseload.llm.token_counts import TokenCounter, compose_prefixes, count_tokens
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_df,
    make_edge_case_documents,
)


@cache
def compiled():
    return TokenCounter(Path(resolve_tokenizer_path(WORD_TOKENIZER)).read_text())


@cache
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))


def true_count(text):
    return len(library().encode(text or "", add_special_tokens=False).ids)


def assert_counts_match(texts):
    assert compiled().count(texts).tolist() == list(map(true_count, texts))


def test_edge_case_texts():
    assert_counts_match(EDGE_CASE_TEXTS)


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text() | st.text("ab'stlrevmd .1\ńİ", max_size=200), min_size=1))
def test_arbitrary_texts(texts):
    assert_counts_match(texts)


def test_concatenated_vocabulary_tokens():
    rng = random.Random(1)
    tokens = sorted(t.removesuffix("</w>") for t in library().get_vocab())
    assert_counts_match(
        ["".join(rng.choices(tokens, k=rng.randint(1, 30))) for _ in range(400)]
    )


def test_words_that_span_many_chunks():
    assert_counts_match(
        [unit * n for unit in ("a", "ha", "!", "lol") for n in (63, 64, 65, 4001)]
    )


def test_counts_match_after_state_cache_reset(monkeypatch):
    monkeypatch.setattr(token_counts, "_KEPT_STATES", 1)
    for text in EDGE_CASE_TEXTS:
        assert_counts_match([text])


def test_prefix_scan_matches_sequential_transitions():
    exit_states, emitted_counts = np.random.default_rng(0).integers(0, 5, (2, 37, 5))
    composed_states, composed_counts = compose_prefixes(exit_states, emitted_counts)
    for entry_state in range(5):
        state, total = entry_state, 0
        for chunk in range(37):
            state, total = (
                exit_states[chunk, state],
                total + emitted_counts[chunk, state],
            )
            assert (
                composed_states[chunk, entry_state],
                composed_counts[chunk, entry_state],
            ) == (state, total)


@pytest.mark.parametrize("section_size", [10, 1 << 16])
def test_count_tokens_matches_reference_tokenizer(spark, section_size):
    rows = make_edge_case_documents(random.Random(2))
    counts_df = count_tokens(
        make_df(spark, rows), resolve_tokenizer_path(WORD_TOKENIZER), section_size
    )
    expected = [
        (doc_id, len((text or "").encode()), true_count(text)) for doc_id, text in rows
    ]
    assert collect_sorted(counts_df, "*") == sorted(expected, key=repr)


def test_empty_input(spark):
    assert (
        count_tokens(
            make_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word-end marks"):
        count_tokens(make_df(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER))
