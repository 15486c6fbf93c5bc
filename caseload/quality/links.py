"""Checks for orphaned foreign keys and for duplicate join keys that cause fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.money import null_to_zero
from caseload.operators.picks import nulls_last
from caseload.operators.unions import union_by_name
from caseload.plans.cases import case_facts
from caseload.plans.leads import is_contract
from caseload.settings import REPORT_DEFAULTS, ReportSettings
from caseload.sources.warehouse import Warehouse, read_table

# Maps each foreign key (table.column) to the table whose id it references.
FOREIGN_KEYS = {
    "decisions.submission_id": "submissions",
    "lead_reviews.submission_id": "submissions",
    "submissions.person_id": "people",
    "legacy_cases.client": "people",
    "billing.case_id": "legacy_cases",
    "intakes.matter_id": "matters",
    "crm_payments.matter_id": "matters",
}


def broken_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned rows for each foreign key."""
    tables = Warehouse(spark, data_dir)

    def audit_foreign_key(fk: str, parent: str) -> DataFrame:
        child, column = fk.split(".")
        if fk == "legacy_cases.client":
            fk_values = case_facts(tables[child]).select("client_ref")
        else:
            fk_values = tables[child].select(column)
        counts = count_broken_links(fk_values, tables[parent].select("id"))
        return counts.select(F.lit(fk).alias("link"), "*")

    return union_by_name(
        *(audit_foreign_key(fk, parent) for fk, parent in FOREIGN_KEYS.items())
    )


def count_broken_links(fk_values: DataFrame, parent_ids: DataFrame) -> DataFrame:
    """Return one row of total, null and orphan counts for a foreign key.

    Both inputs must have a single column, and ``parent_ids`` must be unique.
    """
    rows_per_key = fk_values.toDF("key").groupBy("key").count()
    parent_keys = parent_ids.toDF("key").withColumn("known", F.lit(True))
    is_orphan = F.isnotnull("key") & F.isnull("known")
    return rows_per_key.join(parent_keys, "key", "left").agg(
        null_to_zero(F.sum("count")).alias("row_count"),
        null_to_zero(F.sum(F.when(F.isnull("key"), F.col("count")))).alias("null_rows"),
        null_to_zero(F.sum(F.when(is_orphan, F.col("count")))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def case_number_collisions(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Find case numbers shared by multiple legacy cases or contracts, which fan out report rows."""
    tables = Warehouse(spark, data_dir)
    identifier_counts = (
        case_facts(tables["legacy_cases"])
        .groupBy("case_number", "identifier")
        .agg(
            F.count("*").alias("cases"),
            F.min(F.struct(nulls_last("case_created_at"), "case_id")).alias("first"),
        )
    )
    exploded_numbers = F.explode(F.array_distinct("case_numbers.case_number")).alias(
        "case_number"
    )
    decisions = tables["decisions"].filter(is_contract(settings))
    occurrences = union_by_name(
        identifier_counts,
        decisions.select(exploded_numbers, F.col("id").alias("decision_id")),
        tables["legacy_contracts"].selectExpr(
            "unique_case_identifier AS case_number", "1 AS row"
        ),
    )
    return (
        occurrences.filter(F.isnotnull("case_number"))
        .groupBy("case_number")
        .agg(
            null_to_zero(F.sum("cases")).alias("case_count"),
            F.count("identifier").alias("spellings"),
            F.count("decision_id").alias("decision_count"),
            F.count("row").alias("list_rows"),
            F.min("first")["case_id"].alias("first_case_id"),
        )
        .filter("case_count > 1 OR decision_count + list_rows > 1")
    )


def approx_shared_phones(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find raw phone numbers that appear on enough forms to distort the join to matters."""
    phones = read_table(spark, data_dir, "submissions").select("phone_number")
    return frequent_values(phones, min_share).toDF(
        "phone_number", "estimated_forms", "total_forms"
    )


def frequent_values(df: DataFrame, min_share: float) -> DataFrame:
    """Find values in over ``min_share`` of a single column's non-null rows, with count and total.

    A fixed-size sketch yields a few hundred candidates with no false negatives. A second pass
    counts only those, so the long tail of rare values is never shuffled.
    """
    df = df.toDF("value").dropna()
    candidates = df.stat.freqItems(["value"], min_share / 2).first()[0]
    candidate = F.when(F.col("value").isin(candidates), F.col("value"))
    value_counts = df.groupBy(candidate.alias("value")).count()
    summary = value_counts.agg(
        F.collect_list(F.struct("value", "count")).alias("counts"),
        F.sum("count").alias("total"),
    )
    is_frequent = F.isnotnull("value") & (F.col("count") > F.col("total") * min_share)
    return summary.select(F.inline("counts"), "total").filter(is_frequent)
