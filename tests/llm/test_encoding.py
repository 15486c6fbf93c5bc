import json
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caseload.llm.batches import slice_text_batches
from caseload.llm.encoding import Encoder, resolve_tokenizer_path
from caseload.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.samples import EDGE_CASE_TEXTS


@cache
def encoder_and_library(name, add_prefix_space):
    spec = json.loads(Path(resolve_tokenizer_path(name)).read_text())
    if add_prefix_space:
        spec["pre_tokenizer"]["add_prefix_space"] = True
    return Encoder(json.dumps(spec)), Tokenizer.from_str(json.dumps(spec))


@pytest.mark.parametrize(
    "kind", [(WORD_TOKENIZER, False), (BYTE_TOKENIZER, False), (BYTE_TOKENIZER, True)]
)
@settings(deadline=None, max_examples=150)
@given(st.lists(st.text() | st.text("aB'st .,1\n\té  ́×ÿ", max_size=60), min_size=1))
@example(EDGE_CASE_TEXTS)
@example(["", ""])
def test_piecewise_encoding_matches_full_text_encoding(kind, texts):
    encoder, tokenizer = encoder_and_library(*kind)
    ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1), end_id=7)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


def test_batch_slicing_preserves_rows_and_bounds_size():
    texts = ["x" * size for size in (0, 5000, 1, 1, 900, 900, 0, 3000)]
    batch = pa.record_batch({"text": texts})
    slices = [
        part["text"].to_pylist()
        for part in slice_text_batches([batch.slice(0, 0), batch], 1000)
    ]
    assert sum(slices, []) == texts
    assert all(len("".join(part[1:])) <= 1000 for part in slices)
