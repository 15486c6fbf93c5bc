"""Completeness and validity checks for the CRM export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from caseload.functions.money import null_to_zero
from caseload.functions.parsing import parse_long
from caseload.functions.text import blank_to_null
from caseload.operators.unions import union_by_name
from caseload.sources import crm_export
from caseload.sources.scratch import cached
from caseload.sources.warehouse import Warehouse, read_table

QUARANTINE_TABLE = "crm_quarantine"
ACCEPTED_TABLE = "crm_accepted"


def quarantine_crm_records(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Validate the full export, before any business filter, and return the rejected records.

    Every record is published with its JSON to exactly one of ``crm_accepted`` and
    ``crm_quarantine``. An unparseable page is quarantined as a single row with ``record_no`` 0.
    """
    warehouse = Warehouse.for_writing(spark, data_dir, target_dir)
    with cached(validate_records(warehouse["crm_pages"])) as records:
        accepted = crm_export.get_valid_records(records).drop("reason", "bad_field")
        warehouse.table(ACCEPTED_TABLE).publish(accepted)
        rejected = records.filter(F.isnotnull("reason")).hint("rebalance")
        return warehouse.table(QUARANTINE_TABLE).publish(rejected).drop("raw_json")


def validate_records(pages: DataFrame) -> DataFrame:
    """Return the records of all CRM objects as raw JSON, each with its rejection reason, if any."""
    return union_by_name(
        *(
            crm_export.read_records(
                pages, schema.checked_part(), keep_json=True
            ).select(
                "page_id",
                "record_no",
                F.lit(schema.crm_object).alias("crm_object"),
                F.col("id").alias("record_id"),
                "reason",
                "bad_field",
                "raw_json",
            )
            for schema in crm_export.RECORD_SCHEMAS
        )
    )


def crm_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the export per CRM object and day.

    Counts fetched, unreadable and miscounted pages, and declared and received records.
    """
    return audit_pages(read_table(spark, data_dir, "crm_pages"))


def audit_pages(pages: DataFrame) -> DataFrame:
    """Count pages and their distinct record ids in one pass over the JSON."""
    parsed = pages.select(
        "crm_object",
        F.to_date("fetched_at").alias("fetched_on"),
        crm_export.parse_page(StructType().add("id", StringType())).alias("page"),
    )
    with_counts = parsed.withColumns(
        {
            "stated": null_to_zero(parse_long("page.totalSize")),
            "received": F.array_size("page.records"),
        }
    )
    exploded = with_counts.select(
        "*", F.posexplode_outer("page.records.id").alias("index", "id")
    )

    # Page-level values repeat on every exploded row, so count only the first row of each page.
    is_first_row = null_to_zero("index") == 0
    is_readable_page = is_first_row & F.isnotnull("received")

    def sum_over_readable_pages(column: str) -> Column:
        return null_to_zero(F.sum(F.when(is_readable_page, F.col(column))))

    return exploded.groupBy("crm_object", "fetched_on").agg(
        F.count_if(is_first_row).alias("pages"),
        F.count_if(F.isnull("received")).alias("unreadable_pages"),
        sum_over_readable_pages("stated").alias("stated_records"),
        sum_over_readable_pages("received").alias("received_records"),
        F.count_if(is_first_row & (F.col("stated") != F.col("received"))).alias(
            "miscounted_pages"
        ),
        F.count_distinct(blank_to_null("id")).alias("distinct_ids"),
    )
