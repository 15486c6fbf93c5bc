"""Standalone extracts of the aggregates used in the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.dates import month_start
from caseload.functions.money import MONEY_TOTAL, deposit_credited
from caseload.plans import ledger
from caseload.plans.cases import (
    case_facts,
    earliest_per_identifier,
    first_form_per_person,
)
from caseload.plans.contracts import decision_contracts
from caseload.reports.case_deposits import CASE_DEPOSITS_VIEW, report_case_deposits
from caseload.settings import REPORT_DEFAULTS, ReportSettings
from caseload.sources.warehouse import Warehouse, read_table


def last_review_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max review id and time per lead and stage, aggregated independently."""
    return (
        read_table(spark, data_dir, "lead_reviews")
        .groupBy("submission_id", "stage")
        .agg(F.max("id").alias("last_id"), F.max("time_stamp").alias("last_at"))
    )


def first_form_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min submission id and form date per person, aggregated independently."""
    return first_form_per_person(read_table(spark, data_dir, "submissions")).selectExpr(
        "client_ref AS person_id", "first_form.id AS first_id", "earliest_form_date"
    )


def matter_fees_collected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum settled fee payments per matter: zero if there are none, null if all amounts are null."""
    tables = Warehouse(spark, data_dir)
    fees = (
        ledger.fee_payments(tables["crm_payments"])
        .groupBy(F.col("matter_id").alias("id"))
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
    )
    collected = F.nvl2("payments", "amount", F.lit(0)).alias("collected")
    return tables["matters"].join(fees, "id", "left").select("id", collected)


def credited_down_payments(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Return the amount paid per case of a sales contract, capped at the agreed down payment."""
    tables = Warehouse(spark, data_dir)
    cases = earliest_per_identifier(case_facts(tables["legacy_cases"])).join(
        ledger.paid_per_case(tables["billing"]), "case_id", "left"
    )
    credited = deposit_credited("paid", "down_payment_amount").alias("credited")
    return decision_contracts(tables["decisions"], cases, settings).select(
        "decision_id", "case_number", "case_id", "down_payment_amount", credited
    )


def first_payment_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month in which each billed case's first completed charge was created."""
    charges = ledger.completed_charges(read_table(spark, data_dir, "billing"))
    return charges.groupBy("case_id").agg(
        month_start(F.min("created_at")).alias("first_month")
    )


def first_case_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time of each legacy case's earliest payment attempt, regardless of status."""
    tables = Warehouse(spark, data_dir)
    cases = tables["legacy_cases"].selectExpr("id AS case_id")
    return cases.join(
        ledger.first_payment_per_case(tables["billing"]), "case_id", "left"
    )


def deposits_by_office(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Query the published deposit view for credited and outstanding deposits per office."""
    report_case_deposits(spark, data_dir, settings=settings)
    return spark.sql(f"""
        SELECT office_code,
               count(*) AS cases,
               CAST(sum(deposit_running_total) AS {MONEY_TOTAL}) AS credited,
               CAST(sum(remaining_balance) AS {MONEY_TOTAL}) AS remaining
        FROM {CASE_DEPOSITS_VIEW}
        GROUP BY office_code
        """)
