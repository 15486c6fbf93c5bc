"""Extracts that run each of the reports' joins in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.dates import utc_time
from caseload.operators.joins import join_children, join_lookup
from caseload.operators.picks import first_per_key
from caseload.operators.skew import HotKeys
from caseload.plans import leads
from caseload.plans.cases import case_facts, earliest_per_identifier
from caseload.plans.codes import with_label, with_strategist_names
from caseload.plans.consultations import with_lost_reasons
from caseload.plans.contracts import (
    case_entries,
    client_list_contracts,
    decision_contracts,
)
from caseload.plans.ledger import fee_payments
from caseload.reports.case_register import case_versions
from caseload.settings import REPORT_DEFAULTS, ReportSettings
from caseload.sources.warehouse import Warehouse, read_table


def labelled_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the labels for each decision's status and reason codes."""
    tables = Warehouse(spark, data_dir)
    labelled = with_label(
        tables["decisions"], tables["lookups"], "status", "status_id", "status"
    )
    return with_lost_reasons(labelled, tables["lookups"]).select(
        "id", "status", "not_converted_reason", "reason_for_dnq"
    )


def decision_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the strategist names for each decision's three staff roles."""
    tables = Warehouse(spark, data_dir)
    role_cols = {
        "specialist": "consulted_by_id",
        "contract_author": "contract_coordinator_author",
        "contract_calls": "contract_coordinator_calls_assigned",
    }
    decisions = with_strategist_names(
        tables["decisions"], tables["lookups"], **role_cols
    )
    return decisions.select("id", *role_cols)


def decision_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode decisions to one row per case entry, keeping one row for decisions with no cases."""
    return case_entries(read_table(spark, data_dir, "decisions")).select(
        "decision_id", "status_id", "case_number", "case_type_id", "legacy_id"
    )


def lead_qualifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each lead to all of its qualifying screenings."""
    tables = Warehouse(spark, data_dir)
    return join_children(
        leads.lead_forms(tables["submissions"]),
        leads.qualified_screenings(tables["lead_reviews"]),
        "submission_id",
        row_id="submission_id",
        child_id="screening_id",
        count_keys=False,
    ).select("submission_id", "screening_id", "intake_disposition_date", "call_type")


def client_list_cases(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Join client-list case numbers to legacy cases, ignoring leading and trailing dashes."""
    tables = Warehouse(spark, data_dir)
    cases = case_facts(tables["legacy_cases"])
    contracts = client_list_contracts(tables, cases, settings)
    return contracts.select("case_number", "identifier", "case_id").distinct()


def matter_phone_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each matter to the first form that exactly matches its client's phone number."""
    tables = Warehouse(spark, data_dir)
    matters = tables["matters"].selectExpr(
        "id AS matter_id", "client_phone_number AS phone"
    )
    forms = leads.first_form_per_phone(tables["submissions"])
    joined = join_lookup(matters, forms, "phone", row_id="matter_id")
    return joined.select("matter_id", "phone", "submission_id")


def final_lead_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision with the highest ID for each lead, which may not be the most recent."""
    return leads.final_decisions(read_table(spark, data_dir, "decisions")).select(
        "submission_id", "id", "status_id", utc_time("decided_at").alias("decided_at")
    )


def opening_month_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fee payments made in or before the month their matter was opened."""
    tables = Warehouse(spark, data_dir)
    deadlines = tables["matters"].select(
        F.col("id").alias("matter_id"), F.last_day("open_date").alias("deadline")
    )
    payments = fee_payments(tables["crm_payments"])
    return join_lookup(
        payments,
        deadlines,
        "matter_id",
        row_id="id",
        how="inner",
        hot=HotKeys(tables["crm_payments"], "matter_id"),
    ).filter("payment_date <= deadline")


def earliest_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate legacy cases by identifier, keeping the earliest."""
    cases = earliest_per_identifier(
        case_facts(read_table(spark, data_dir, "legacy_cases"))
    )
    return cases.select("identifier", "case_id", "case_created_at")


def contract_per_case_number(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Deduplicate sales contract rows by case number, treating all nulls as a single key."""
    tables = Warehouse(spark, data_dir)
    cases = earliest_per_identifier(case_facts(tables["legacy_cases"]))
    contracts = decision_contracts(tables["decisions"], cases, settings)
    return first_per_key(contracts, ["case_number"], ["case_id", "decision_id"]).select(
        "case_number", "case_id", "decision_id", "signing_date"
    )


def case_number_mentions(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Return distinct case number records from all three source systems in a common schema."""
    return case_versions(Warehouse(spark, data_dir), settings)
