"""Queries that run each operator on its full table in a data directory with production settings."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm.corpus import read_table
from caseload.llm.decontamination import flag_contamination
from caseload.llm.embedding_dedup import find_near_duplicate_vectors
from caseload.llm.encoding import resolve_tokenizer_path
from caseload.llm.jaccard_join import jaccard_classes
from caseload.llm.packing import pack_documents
from caseload.llm.token_counts import count_tokens
from caseload.llm.token_store import TokenStore
from caseload.llm.toxicity import REJECTION_SCORE, score_toxicity
from caseload.llm.url_filters import apply_url_rules, site_rules, wildcard_rules
from caseload.llm.warc_reader import read_archives
from caseload.llm.warc_writer import PAGE_ID_FIELD, REFERS_TO_PAGE_FIELD, write_archives
from caseload.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0
CONTEXT_TOKENS = 2048
SEQUENCE_TOKENS = 1024

# Crawl policy: (action, host, path) site rules, and patterns for URLs that match no site rule.
SITES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
BLOCKED_PATTERNS = (
    "casino",
    "bets",
    "poker",
    "pills",
    "viagra",
    "porn",
    "xxx",
    "/wp-admin/*.php",
)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Store all token ids as Parquet, and read back each document's position and checksum."""
    store = TokenStore(spark, target_dir or new_scratch_path(spark, "token-ids"))
    docs = read_table(spark, data_dir, "documents")
    store.write(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), WORD_END_ID
    )
    checksum = F.arrow_udf(_checksums, "long")("ids")
    return store.documents().select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(docs, tokenizer_path, BYTE_END_ID, SEQUENCE_TOKENS)
    return with_piece_checksums(pieces).drop("ids")


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed pieces so readers can verify their token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors with high cosine similarity, and mark the one to keep per group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, training_labels(spark, data_dir))
    predicted = (F.col("score") >= REJECTION_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~_is_holdout())


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, link count and ``kept`` flag."""
    return jaccard_classes(read_table(spark, data_dir, "documents")).drop("text_hash")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page, reporting the matching site ``rule`` or fallback ``pattern``."""
    sites = _literal_rows(spark, SITES, "action", "host", "path")
    pattern_rows = [("block", pattern) for pattern in BLOCKED_PATTERNS]
    patterns = _literal_rows(spark, pattern_rows, "action", "pattern")
    rules = site_rules(sites).unionByName(wildcard_rules(patterns))
    is_site_rule = F.col("priority") > 0
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each record's metadata."""
    path = target_dir or new_scratch_path(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), path)

    def get_field(name: str) -> Column:
        return F.col("fields")[name.lower()]

    # A revisit record has no payload, but its headers describe the original payload.
    is_response = get_field("WARC-Type") == "response"
    declared_size = F.regexp_extract("http_header", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    declared_digest = F.substring_index(get_field("WARC-Payload-Digest"), ":", -1)
    size = F.when(is_response, F.octet_length("payload")).otherwise(declared_size)
    digest = F.when(is_response, F.sha2("payload", 256)).otherwise(declared_digest)
    return read_archives(spark, path).select(
        get_field(PAGE_ID_FIELD).cast("long").alias("page_id"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        get_field("WARC-Type").alias("record_type"),
        get_field(REFERS_TO_PAGE_FIELD).cast("long").alias("refers_to"),
    )


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _checksums(ids: pa.Array) -> pa.Array:
    values = ids.values.to_numpy().astype("<i4", copy=False)
    ranges = pairwise(ids.offsets.to_numpy())
    return pa.array(
        [zlib.crc32(values[start:stop]) for start, stop in ranges], pa.int64()
    )


def _literal_rows(spark: SparkSession, rows, *names: str) -> DataFrame:
    structs = [F.struct(*map(F.lit, row)) for row in rows]
    return (
        spark.range(1, numPartitions=1).select(F.inline(F.array(*structs))).toDF(*names)
    )
