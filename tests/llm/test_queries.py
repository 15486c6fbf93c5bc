"""Tests for the built-in queries and the pipeline, using the sample tables and a synthetic corpus."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from caseload.llm import queries, queries_sql
from caseload.llm.corpus import read_table
from caseload.llm.encoding import resolve_tokenizer_path
from tests.llm.samples import collect_sorted, make_df, random_text
from tests.support import to_multiset, collect_by_key


def encode_documents(data_dir, tokenizer_name):
    docs = (
        pq.read_table(Path(data_dir, "documents.parquet")).sort_by("doc_id").to_pydict()
    )
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(tokenizer_name)
    ).encode_batch(docs["text"])
    return {doc_id: encoding.ids for doc_id, encoding in zip(docs["doc_id"], encodings)}


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def test_token_counts_and_files_match_reference_tokenizer(spark, sample_dir):
    encoded = encode_documents(sample_dir, queries.WORD_TOKENIZER)
    counts = collect_by_key(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert counts == {
        doc_id: (len(ids), len(ids) > 2048) for doc_id, ids in encoded.items()
    }

    start_offsets = accumulate((len(ids) + 1 for ids in encoded.values()), initial=0)
    expected = [
        (doc_id, start, len(ids) + 1, checksum([*ids, 1]))
        for (doc_id, ids), start in zip(encoded.items(), start_offsets)
    ]
    assert collect_sorted(queries.token_id_files(spark, sample_dir), "*") == sorted(
        expected, key=repr
    )


def test_packed_piece_checksums_match_token_ids(spark, sample_dir):
    encoded = encode_documents(sample_dir, queries.BYTE_TOKENIZER)
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    for piece in pieces:
        ids = [*encoded[piece.doc_id], 0]
        assert piece.ids_crc32 == checksum(
            ids[piece.start : piece.start + piece.length]
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(len(ids) + 1 for ids in encoded.values())
    assert total_tokens >= 0.995 * 1024 * len({piece.sequence_id for piece in pieces})


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.warc_round_trip])
def test_page_queries_match_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(
            getattr(queries_sql, query.__name__.upper())
        ).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types and to_multiset(
        actual
    ) == to_multiset(expected)


def test_toxicity_on_held_out_labels(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir)
    rows = scores_df.join(read_table(spark, large_dir, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    y_true, y_pred = np.array(
        [(row.toxic, row.predicted) for row in rows if row.held_out]
    ).T
    assert y_true @ y_pred >= 0.98 * y_pred.sum()
    # About 6% of the texts labelled toxic contain no abusive word and cannot be detected, which limits recall.
    assert y_true @ y_pred >= 0.91 * y_true.sum()


@pytest.fixture
def planted(spark, tmp_path):
    """Write a synthetic corpus with a document for each stage to remove, and return its directory."""
    rng = random.Random(13)
    benchmark_text = random_text(rng, 30)
    words = random_text(rng, 300).split()
    rows = [
        (n, f"{random_text(rng, 50)}\nSubscribe to our newsletter.") for n in range(40)
    ]
    rows += [(n, f"{random_text(rng, 30)} stupid idiot scum") for n in range(100, 106)]
    rows += [(200, rows[0][1].upper()), (40, " ".join(words))]
    rows += [(300, "\n".join(" ".join(words[n : n + 20]) for n in range(0, 300, 20)))]
    rows += [
        (400, f"{random_text(rng, 40)} {benchmark_text} {random_text(rng, 40)}"),
        (41, None),
        (42, ""),
        rows[7],
    ]
    rows += [(None, "no id"), (43, random_text(rng, 30_000))]
    labels = [(n, int(n >= 100)) for n in [*range(20), 100, 101, 102, 103]]
    rows_with_length = [
        (doc_id, text, None if text is None else len(text)) for doc_id, text in rows
    ]
    for name, table_rows, schema in [
        ("documents", rows_with_length, "doc_id long, text string, n_chars long"),
        ("labels", labels, "doc_id long, toxic int"),
        ("benchmark", [(1, benchmark_text)], "item_id long, text string"),
    ]:
        make_df(spark, table_rows, schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    return str(tmp_path)
