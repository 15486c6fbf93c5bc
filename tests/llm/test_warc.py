import gzip
import random
from itertools import accumulate

import pytest
from pyspark.errors import PythonException

from caseload.llm import warc_writer
from caseload.llm.warc_reader import read_archives
from caseload.llm.warc_writer import write_archives
from tests.llm.samples import collect_sorted, make_df

PAGES_SCHEMA = "page_id long, url string, html string"


def record(payload: bytes, content_length: int | None = None) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nNote: folded\r\n\tline\r\nContent-Length: %d\r\n"
    return (
        header % (len(payload) if content_length is None else content_length)
        + b"\r\n"
        + payload
        + b"\r\n\r\n"
    )


def make_archive_like_payloads():
    """Generate synthetic payloads that could be mistaken for WARC records."""
    rng = random.Random(12)
    inner_record = record(b"inner")
    payloads = [rng.randbytes(rng.randint(0, 150)) for _ in range(12)]
    payloads += [
        inner_record * 20,
        record(record(inner_record)),
        b"WARC/1.1\r\n" * 30,
        gzip.compress(inner_record) * 3,
    ]
    # These fake records end on real record boundaries: the enclosing record's and the next one's.
    return [
        *payloads,
        inner_record[:-4],
        record(b"", len(record(b"next")))[:-4],
        b"next",
        b"",
    ]


def test_reads_only_top_level_records(spark, tmp_path):
    payloads = make_archive_like_payloads()
    expected = []
    uncompressed = [record(payload) for payload in payloads]
    # Compression level 0 keeps the fake magic bytes visible inside the gzip members.
    for name, parts in [
        ("a b%20.warc", uncompressed),
        ("c.gz", [gzip.compress(r, 0) for r in uncompressed]),
    ]:
        (tmp_path / name).write_bytes(b"".join(parts))
        expected += zip(
            [0, *accumulate(map(len, parts))], payloads, ["folded line"] * len(payloads)
        )
    (tmp_path / "empty.warc").touch()
    for split_bytes in (401, 1 << 20):
        records_df = read_archives(spark, str(tmp_path), split_bytes)
        assert collect_sorted(records_df, "offset", "payload", "fields.note") == sorted(
            expected, key=repr
        )


def test_truncated_record_raises_only_in_strict_mode(spark, tmp_path):
    # The second record is deliberately truncated.
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole") + record(b"lost")[:-6] + record(b"after")
    )
    with pytest.raises(PythonException, match="no well-formed record"):
        read_archives(spark, str(tmp_path)).collect()
    assert collect_sorted(
        read_archives(spark, str(tmp_path), strict=False), "payload"
    ) == [(b"whole",)]


@pytest.mark.parametrize("broadcast_payloads", [0, warc_writer.BROADCAST_PAYLOADS])
def test_round_trip_with_revisits(spark, tmp_path, monkeypatch, broadcast_payloads):
    monkeypatch.setattr(warc_writer, "BROADCAST_PAYLOADS", broadcast_payloads)
    min_size_html = "é" * 50
    short_html = "x" * 99
    nested_warc = record(b"inner").decode() * 9000
    rows_with_original_id = [
        (5, "http://b.example/", min_size_html, "2"),
        (2, "http://a.example/", min_size_html, None),
        (2, "http://a.example/", min_size_html, "2"),
        (None, None, min_size_html, "2"),
        (6, "http://c.example/\r\nWARC-Type: forged", short_html, None),
        (7, "", short_html, None),
        (8, "http://d.example/", None, None),
        (9, "http://e.example/", nested_warc, None),
    ]
    path = str(tmp_path / "archives")
    write_archives(
        make_df(spark, [row[:3] for row in rows_with_original_id], PAGES_SCHEMA), path
    )
    records = read_archives(spark, path, 300_000).collect()

    actual = [
        (
            *map(row.fields.get, ["page-id", "warc-type", "refers-to-page-id"]),
            row.payload.decode(),
        )
        for row in records
    ]
    expected = [
        (
            page_id and str(page_id),
            *(
                ("revisit", original_id, "")
                if original_id
                else ("response", None, html or "")
            ),
        )
        for page_id, _, html, original_id in rows_with_original_id
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    types_by_id = {
        row.fields["warc-record-id"]: row.fields["warc-type"] for row in records
    }
    assert {types_by_id.get(row.fields.get("warc-refers-to")) for row in records} == {
        None,
        "response",
    }


def test_empty_input(spark, tmp_path):
    write_archives(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "archives"))
    assert read_archives(spark, str(tmp_path / "archives")).collect() == []
