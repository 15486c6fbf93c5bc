"""Components of the contract list, each exposed as a standalone report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.plans import cases as case_plans
from caseload.plans import contracts as contract_plans
from caseload.plans import matters as matter_plans
from caseload.plans.codes import with_specialist_email
from caseload.plans.leads import first_qualified_screenings
from caseload.plans.ledger import first_payment_per_case
from caseload.settings import REPORT_DEFAULTS, ReportSettings
from caseload.sources.warehouse import Warehouse, read_table


def contracts_from_decisions(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Explode sales contracts into their cases without double-counting bundle amounts."""
    tables = Warehouse(spark, data_dir)
    cases = case_plans.earliest_per_identifier(
        case_plans.case_facts(tables["legacy_cases"])
    )
    contracts = contract_plans.decision_contracts(tables["decisions"], cases, settings)
    return (
        contract_plans.with_case_types(contracts, tables["lookups"])
        .select(
            "decision_id",
            "case_number",
            "case_id",
            "signing_date",
            "department",
            "case_type",
            "case_sub_type",
            "contract_total",
            "opening_deposit",
            "initial_payment",
            "legacy_case",
            "is_signed",
            "is_converted",
        )
        .distinct()
    )


def decision_contract_contacts(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Return staff and client details per sales contract, preferring case data to web form data."""
    tables = Warehouse(spark, data_dir)
    cases = case_plans.with_clients(
        case_plans.earliest_per_identifier(
            case_plans.case_facts(tables["legacy_cases"])
        ),
        case_plans.person_profiles(tables["people"], settings),
    )
    contracts = contract_plans.decision_contracts(tables["decisions"], cases, settings)
    return (
        contract_plans.with_contacts(contracts, tables)
        .select(
            "decision_id",
            "case_number",
            "full_name",
            "email",
            "phone",
            "client_id",
            "residence_country",
            "portal_link",
            "specialist",
            "contract_author",
            "contract_calls",
        )
        .distinct()
    )


def contracts_from_client_list(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Parse the manual client list's amounts and join it to legacy cases and first payments."""
    tables = Warehouse(spark, data_dir)
    cases = case_plans.case_facts(tables["legacy_cases"]).join(
        first_payment_per_case(tables["billing"]), "case_id", "left"
    )
    return (
        contract_plans.client_list_contracts(tables, cases, settings)
        .select(
            "case_number",
            "case_id",
            "case_status",
            "signing_date",
            "contract_total",
            "opening_deposit",
            "initial_payment",
            "first_paid_on",
            "department",
            "is_signed",
            "is_converted",
        )
        .distinct()
    )


def contracts_from_matters(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Derive each matter's case number, signing date, client age and department for reporting."""
    return matter_plans.matter_facts(
        read_table(spark, data_dir, "matters"), settings
    ).select(
        "matter_id",
        "client_id",
        "legacy_case",
        "age",
        "signing_date",
        "case_number",
        "department",
        "review_department",
        "sub_type",
        "case_status",
    )


def matter_lead_link(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Link each matter to its lowest-ID submission, screening, decision and intake.

    Submissions are joined on the raw phone number, without normalization. ``candidates`` counts the
    submissions with that number, which indicates how ambiguous the match is.
    """
    tables = Warehouse(spark, data_dir)
    leads = matter_plans.phone_leads(tables["submissions"], tables["decisions"]).join(
        first_qualified_screenings(tables["lead_reviews"]), "submission_id", "left"
    )
    matters = matter_plans.with_leads(
        matter_plans.matter_facts(tables["matters"], settings), leads
    )
    return matter_plans.with_first_intakes(matters, tables["intakes"]).select(
        "matter_id",
        "candidates",
        "submission_id",
        "screening_id",
        "intake_disposition_date",
        "call_type",
        "decision_id",
        "consulta_date",
        "intake_filled_date",
        "intake_id",
        "referral_source",
    )


def matter_staff_roles(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Look up the names of each matter's specialist, contract author and coordinator."""
    tables = Warehouse(spark, data_dir)
    lookups = tables["lookups"]
    matters = matter_plans.with_leads(
        matter_plans.matter_facts(tables["matters"], settings),
        matter_plans.phone_leads(tables["submissions"], tables["decisions"]),
    )
    return with_specialist_email(
        matter_plans.with_staff(matters, lookups), lookups
    ).select(
        "matter_id",
        "contract_author",
        "contract_calls",
        "specialist",
        "review_specialist",
        "specialist_email",
    )


def case_client_profiles(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Join each legacy case to its client's profile, using the client ID parsed from its JSON."""
    tables = Warehouse(spark, data_dir)
    return case_plans.with_clients(
        case_plans.case_facts(tables["legacy_cases"]),
        case_plans.person_profiles(tables["people"], settings),
    ).select(
        "case_id",
        "person_id",
        "full_name",
        "birth_date",
        "age",
        "address",
        "portal_link",
        "contract_number",
    )


def case_first_submission(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Join each legacy case to its client's first submission, unless it postdates the case."""
    tables = Warehouse(spark, data_dir)
    return case_plans.with_clients_and_first_forms(
        case_plans.case_facts(tables["legacy_cases"]),
        case_plans.person_profiles(tables["people"], settings),
        tables["submissions"],
    ).select(
        "case_id",
        "person_id",
        "submission_id",
        "intake_filled_date",
        "earliest_form_date",
    )


def case_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each legacy case's latest timeline activity, falling back to its stored status."""
    from_timeline = F.isnotnull("newest_entry.activity")
    return case_plans.case_facts(read_table(spark, data_dir, "legacy_cases")).select(
        "case_id",
        F.col("current_status").alias("case_status"),
        F.when(from_timeline, F.col("newest_entry.instant")).alias("status_at"),
        from_timeline.alias("from_timeline"),
    )
