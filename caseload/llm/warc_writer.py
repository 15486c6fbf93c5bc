"""Write web pages as WARC 1.1 archives, deduplicating payloads with revisit records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.corpus import repeat_rows
from caseload.sources.scratch import materialize

# Maximum number of revisit targets to broadcast (about 150 bytes each). More use a regular join.
BROADCAST_PAYLOADS = 250_000

# Non-standard WARC header fields added by this library.
PAGE_ID_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"

_LINE_END = "\r\n"


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the smallest ID (nulls last) becomes the
    response record and the rest become revisit records. Ties produce exactly one response.

    A null ID or URL omits the corresponding header field, and line breaks in URLs are
    percent-encoded. Extra columns are ignored, and empty input produces an empty archive. Files
    are written through Spark's commit protocol, so task retries leave no duplicate output.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
    ).withColumn("record_id", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))

    originals = materialize(
        _revisit_targets(pages.filter(F.col("size") >= min_revisit_bytes))
    )
    n_originals, max_copies = originals.agg(
        F.count("*"), F.max("original_copies")
    ).first()
    if n_originals <= BROADCAST_PAYLOADS:
        originals = F.broadcast(originals)
    pages = pages.join(originals, "digest", "left")

    is_original = F.coalesce(
        F.col("record_id") == F.col("original_record"), F.lit(True)
    )
    records = pages.withColumn("is_response", is_original)
    if (max_copies or 0) > 1:
        # Exact duplicates have no tiebreaker, so number the copies to pick a single response.
        is_tied = is_original & (F.coalesce("original_copies", F.lit(1)) > 1)
        tied = repeat_rows(pages.filter(is_tied).distinct(), "original_copies")
        tied = tied.withColumn("is_response", F.col("copy") == 0).drop("copy")
        records = records.filter(~is_tied).drop("original_copies").unionByName(tied)
    records.select(_format_record(captured_at)).write.text(
        path, "none", lineSep=_LINE_END * 2
    )


def _revisit_targets(pages: DataFrame) -> DataFrame:
    """Return the original record that revisit records refer to, for each duplicated payload."""
    counts = pages.groupBy("digest", "page_id", "record_id").count()
    sort_key = F.struct(
        F.isnull("page_id").alias("unnamed"), "page_id", "record_id", "count"
    )
    payloads = counts.groupBy("digest").agg(
        F.min(sort_key).alias("first"), F.sum("count").alias("rows")
    )
    return payloads.filter("rows > 1").selectExpr(
        "digest",
        "first.page_id AS original_page",
        "first.record_id AS original_record",
        "first.count AS original_copies",
    )


def _format_record(captured_at: str) -> Column:
    """Serialize a record without its trailing blank lines. Revisit records omit the HTTP body."""
    is_response = F.col("is_response")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    body = F.when(is_response, F.col("payload")).otherwise("")
    revisit_id = F.md5(F.concat(F.lit("revisit"), "record_id"))
    escaped_url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_response, "response").otherwise("revisit"),
            "WARC-Record-ID": _format_urn(
                F.when(is_response, F.col("record_id")).otherwise(revisit_id)
            ),
            "WARC-Date": F.lit(captured_at),
            "WARC-Target-URI": escaped_url,
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
            "WARC-Profile": F.when(
                ~is_response,
                "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            ),
            "WARC-Refers-To": F.when(
                ~is_response, _format_urn(F.col("original_record"))
            ),
            PAGE_ID_FIELD: F.col("page_id"),
            REFERS_TO_PAGE_FIELD: F.when(~is_response, F.col("original_page")),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(http_header) + F.octet_length(body),
        },
    )
    return F.concat(warc_header, http_header, body)


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(_LINE_END, F.lit(start_line), *lines, F.lit(_LINE_END))


def _format_urn(hex_digits: Column) -> Column:
    return F.regexp_replace(
        hex_digits, "(.{8})(.{4})(.{4})(.{4})(.+)", "<urn:uuid:$1-$2-$3-$4-$5>"
    )
