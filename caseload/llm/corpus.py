"""Helpers for reading corpus tables and keying documents whose ids may be duplicated or null."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm.staging import stage_for_join

# Rows with the same id and text count as one document, and operators treat them identically.
DOCUMENT_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid column name collisions."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and a non-null ``text``."""
    return select_texts(docs).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text"
    )


def document_sort_key(*extra_cols: str) -> Column:
    """Build a sort key that orders by ``DOCUMENT_KEY`` with null ids last, then ``extra_cols``."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY, *extra_cols)


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to findings on ``DOCUMENT_KEY``, aliasing the sides as ``doc`` and ``found``.

    Findings are narrow rows, so the documents are shuffled only when there are very many findings.
    """
    same_id = F.col("doc.doc_id").cast("long").eqNullSafe(F.col("found.doc_id"))
    same_text = F.xxhash64(text_or_empty()) == F.col("found.text_hash")
    return docs.alias("doc").join(
        stage_for_join(findings).alias("found"), same_id & same_text, how
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Remove documents whose ``DOCUMENT_KEY`` appears in ``rejected``, keeping all columns."""
    return join_findings(docs, rejected.select(*DOCUMENT_KEY), "left_anti")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, reversing a grouping of identical rows.

    A zero-based ``copy`` index replaces the column. Exploding in chunks limits the array sizes.
    """
    chunk_size = 4096
    last_index = F.col(count_col) - 1
    chunks = df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), last_index, F.lit(chunk_size)))
    )
    chunk_indices = F.sequence(
        "copy", F.least(F.col("copy") + chunk_size - 1, last_index)
    )
    return chunks.withColumn("copy", F.explode(chunk_indices)).drop(count_col)
