import random
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from caseload.llm.encoding import resolve_tokenizer_path
from caseload.llm.queries import WORD_TOKENIZER
from caseload.llm.token_store import Layout, TokenStore
from caseload.session import session_conf
from tests.llm.samples import make_df, make_edge_case_documents
from tests.support import get_physical_plan

ROWS = make_edge_case_documents(random.Random(3), 300)


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "store"
    store = TokenStore(spark, str(store_dir))
    layout = Layout(request.param, 8192, 1024)
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.write(
            make_df(spark, ROWS), resolve_tokenizer_path(WORD_TOKENIZER), 1, layout
        )
    return store, sorted(store_dir.glob("tokens/*.parquet")), request.param


def test_round_trip_in_id_order(written):
    stored = sorted(written[0].documents().collect(), key=lambda row: row.start)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = [
        (doc_id, tokenizer.encode(text or "").ids + [1]) for doc_id, text in ROWS
    ]
    assert sorted(((r.doc_id, r.ids) for r in stored), key=repr) == sorted(
        expected, key=repr
    )
    assert [r.doc_id for r in stored] == [None, None] + sorted(
        i for i, _ in ROWS if i is not None
    )
    assert [r.start for r in stored] == [0, *accumulate(r.n_tokens for r in stored)][
        :-1
    ]


def test_parquet_files_use_configured_layout(written):
    _, files, encoding = written
    doc_ids = [
        i
        for file in files
        for i in pq.read_table(file)["doc_id"].drop_null().to_pylist()
    ]
    assert len(files) > 1 and doc_ids == sorted(doc_ids)
    footer = pq.read_metadata(files[2])
    column_chunk = footer.row_group(0).column(footer.num_columns - 1)
    expected_encoding = {
        "dictionary": "PLAIN_DICTIONARY",
        "delta": "DELTA_BINARY_PACKED",
    }[encoding]
    assert footer.num_row_groups > 1 and expected_encoding in column_chunk.encodings
    assert (
        column_chunk.has_offset_index and footer.row_group(0).column(0).has_column_index
    )


def test_token_ranges(written):
    store = written[0]
    token_stream = [
        i for row in store.documents().orderBy("start").collect() for i in row.ids
    ]
    for start, stop in [
        (0, 1),
        (4321, 30_000),
        (len(token_stream) - 3, 10**9),
        (10**8, 10**9),
    ]:
        rows = sorted(
            store.token_range(start, stop).collect(), key=lambda row: row.start
        )
        assert [i for row in rows for i in row.ids] == token_stream[start:stop]


def test_metadata_reads_push_down_filters_and_prune_ids_column(spark, written):
    with session_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            written[0].documents().filter("doc_id = 17").drop("ids")
        )
    assert "EqualTo(doc_id,17)" in plan and "ids:array" not in plan


def test_writes_empty_input_and_rejects_overwrite(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(make_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER), 1)
    assert store.documents().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(make_df(spark, ROWS), resolve_tokenizer_path(WORD_TOKENIZER), 1)
