"""Extracts that show each business rule's derived columns alongside their inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions import rules
from caseload.operators.joins import join_codes, join_lookup
from caseload.plans import contracts
from caseload.plans.cases import case_facts, earliest_per_identifier, person_profiles
from caseload.plans.codes import code_list
from caseload.plans.consultations import crm_consultations, with_cases
from caseload.plans.leads import lead_forms, with_form_matches
from caseload.plans.matters import matter_facts
from caseload.reports.contract_list import matter_rows
from caseload.settings import REPORT_DEFAULTS, ReportSettings
from caseload.sources.warehouse import Warehouse, read_table


def matter_contract_rows(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Conform matters to the contract list schema, padding with constant and null columns."""
    return matter_rows(Warehouse(spark, data_dir), settings)


def best_lead_contacts(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Return each lead's contact details from the legacy case system, falling back to the form."""
    tables = Warehouse(spark, data_dir)
    forms = lead_forms(tables["submissions"]).withColumn(
        "client_ref", F.col("form_person_id")
    )
    profiles = person_profiles(tables["people"], settings)
    leads = join_lookup(forms, profiles, "client_ref", row_id="submission_id")
    contact_cols = contracts.coalesce_contact_details()
    return leads.withColumns(contact_cols).select("submission_id", *contact_cols)


def contract_case_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each case entry's type, using the free-text type if its decision has no type code."""
    tables = Warehouse(spark, data_dir)
    entries = contracts.case_entries(tables["decisions"])
    return contracts.with_case_types(entries, tables["lookups"]).select(
        "decision_id", "case_number", "own_case_type_id", "own_case_type", "case_type"
    )


def contract_flags(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Flag whether each sales contract case is a legacy case, was opened, and is still open."""
    tables = Warehouse(spark, data_dir)
    cases = earliest_per_identifier(case_facts(tables["legacy_cases"]))
    return contracts.decision_contracts(tables["decisions"], cases, settings).select(
        "decision_id",
        "case_number",
        "legacy_id",
        "legacy_case",
        "is_signed",
        "is_converted",
    )


def client_list_attorneys(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Map each client-list row's attorney code to a department and that department's attorney."""
    client_rows = contracts.client_list(
        read_table(spark, data_dir, "legacy_contracts"), settings
    )
    attorney = rules.map_values("department", settings.attorneys)
    return client_rows.select(
        "case_number", "department", attorney.alias("assigned_attorney")
    )


def intake_outcomes(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Return each intake's outcome and the fields it is derived from."""
    tables = Warehouse(spark, data_dir)
    return crm_consultations(tables["intakes"], tables["matters"], settings).select(
        "intake_id",
        "matter_id",
        "dnq",
        "strategy_analyst_status",
        "status_id",
        "status",
    )


def decision_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decision's status per case.

    A decision awaiting its deposit is reported as converted if a matching case exists.
    """
    tables = Warehouse(spark, data_dir)
    entries = contracts.case_entries(tables["decisions"])
    cases = earliest_per_identifier(case_facts(tables["legacy_cases"]))
    return with_cases(entries, cases, tables).select(
        "decision_id", "case_number", "case_id", "status_id", "status"
    )


def matter_departments(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Return each matter's department as inferred by the contract list and the business review."""
    return matter_facts(read_table(spark, data_dir, "matters"), settings).select(
        "matter_id", "case_type", "case_sub_type", "department", "review_department"
    )


def bundle_shares(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Return each case's share of its sales contract's total, deposit and initial payment."""
    return contracts.contract_entries(
        read_table(spark, data_dir, "decisions"), settings
    ).select(
        "decision_id",
        "case_number",
        "bundle_case_contract",
        "contract_total",
        "opening_deposit",
        "initial_payment",
    )


def first_case_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case entry's price and down payment, zeroed for all but a client's first case."""
    count_col = "case_number_client_count"
    amount_cols = ("contract_price", "down_payment_amount")
    return contracts.case_entries(read_table(spark, data_dir, "decisions")).select(
        "decision_id",
        "case_number",
        count_col,
        *(
            rules.first_case_only(col_name, count_col).alias(col_name)
            for col_name in amount_cols
        ),
    )


def lead_offices(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Return the office each lead would be attributed to, per matching ZIP code lookup row."""
    tables = Warehouse(spark, data_dir)
    offices = code_list(
        tables["lookups"], "office_zip", "zip_code", serving_office="office_code"
    )
    office = rules.credited_office(
        "serving_office", "form_filled_date", settings.office_launches
    )
    return join_codes(tables["submissions"], offices, "zip_code").select(
        "id", "form_filled_date", "serving_office", office.alias("office_code")
    )


def matter_signing_dates(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Return each matter's reported signing date, using its open date from the cutover onward."""
    return matter_facts(read_table(spark, data_dir, "matters"), settings).select(
        "matter_id", "intake_signed_date", "open_date", "signing_date"
    )


def consultation_dates(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Return each intake's reported consultation date in the local time zone."""
    local_date = rules.consultation_date(settings.local_zone).alias("consulta_date")
    return read_table(spark, data_dir, "intakes").select(
        "id",
        "matter_id",
        "converted_date",
        "consulta_scheduled_date",
        "created_date",
        local_date,
    )


def reported_submission_ids(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Return the submission ID reported for each intake, which may be the placeholder ID."""
    tables = Warehouse(spark, data_dir)
    intakes = tables["intakes"].selectExpr("id AS intake_id", "name")
    matched = with_form_matches(intakes, tables["submissions"], settings)
    return matched.select("intake_id", "name", "submission_id")
