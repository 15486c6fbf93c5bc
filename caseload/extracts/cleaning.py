"""Extracts for comparing raw values with the cleaned, cast or formatted values in reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions import dates, money, parsing, text
from caseload.operators.unions import conform_to_schema
from caseload.plans.cases import person_profiles
from caseload.plans.contracts import client_list
from caseload.settings import REPORT_DEFAULTS, ReportSettings
from caseload.sources.schemas import DATE, BIGINT, TEXT, TIMESTAMP
from caseload.sources.warehouse import read_table

INTAKE_NAME_PREFIX = "INT-"


def lead_mailing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each lead's full name and address. Each is null if any of its components is null."""
    return read_table(spark, data_dir, "submissions").select(
        "id",
        text.join_strict(" ", "first_name", "last_name").alias("full_name"),
        text.join_strict(", ", "street_address", "city", "state", "zip_code").alias(
            "address"
        ),
    )


def matter_links(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Build the CRM URLs for each matter and its intake."""
    suffix = settings.crm_url_suffix
    return read_table(spark, data_dir, "matters").select(
        "id",
        text.record_url(settings.crm_matter_url, "id", suffix).alias("matter_url"),
        text.record_url(settings.crm_intake_url, "intake_id", suffix).alias(
            "intake_url"
        ),
    )


def matter_case_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the case number from each matter's display name."""
    case_number = text.display_case_number("display_name").alias("case_number")
    return read_table(spark, data_dir, "matters").select(
        "id", "display_name", case_number
    )


def trimmed_case_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing dashes from each legacy case identifier."""
    case_number = text.trim_dashes("case_number_identifier").alias("case_number")
    cases = read_table(spark, data_dir, "legacy_cases")
    return cases.select("id", "case_number_identifier", case_number)


def intake_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each intake name as an integer after trimming prefix characters (null if invalid)."""
    serial = parsing.parse_long(F.ltrim("name", F.lit(INTAKE_NAME_PREFIX))).alias(
        "serial"
    )
    return read_table(spark, data_dir, "intakes").select("id", "name", serial)


def intake_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate all digits in each intake name and parse them as an integer."""
    intake_number = parsing.parse_long(text.extract_digits("name")).alias(
        "intake_number"
    )
    return read_table(spark, data_dir, "intakes").select("id", "name", intake_number)


def matter_sub_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the two-digit code suffix from each matter's sub-type."""
    sub_type = text.strip_code_suffix("case_sub_type").alias("sub_type")
    return read_table(spark, data_dir, "matters").select(
        "id", "case_sub_type", sub_type
    )


def client_list_amounts(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Parse the manually entered amounts in each client-list row as monetary values."""
    client_rows = client_list(read_table(spark, data_dir, "legacy_contracts"), settings)
    return client_rows.select(
        "case_number", "contract_total", "opening_deposit", "initial_payment"
    )


def short_intake_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the checksum from each intake ID."""
    short_id = text.strip_checksum("id").alias("short_id")
    return read_table(spark, data_dir, "intakes").select("id", short_id)


def matter_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase each matter's status to match the legacy case system's format."""
    case_status = F.upper("status").alias("case_status")
    return read_table(spark, data_dir, "matters").select("id", "status", case_status)


def client_ages(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Return each legacy contact's parsed birth date (null if invalid) and age."""
    profiles = person_profiles(read_table(spark, data_dir, "people"), settings)
    return profiles.select("person_id", "birth_date", "age")


def local_intake_dates(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Return each intake's creation date in the local time zone."""
    created_on = dates.local_date("created_date", settings.local_zone).alias(
        "created_on"
    )
    return read_table(spark, data_dir, "intakes").select(
        "id", "created_date", created_on
    )


def case_opening_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last day of the month in which each legacy case was opened."""
    return read_table(spark, data_dir, "legacy_cases").select(
        "id",
        dates.month_start("created_at").alias("first_day"),
        F.last_day("created_at").alias("last_day"),
    )


def deposit_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matter's inclusive cutoff date for opening deposit payments as an ISO string."""
    deadline = F.date_format(F.last_day("open_date"), "yyyy-MM-dd").alias("deadline")
    return read_table(spark, data_dir, "matters").select("id", "open_date", deadline)


def matter_deposit_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each matter's credited and remaining deposit amounts from the CRM fields."""
    paid_col = "initial_deposit_paid"
    due_col = "initial_deposit_total"
    return read_table(spark, data_dir, "matters").select(
        "id",
        money.deposit_credited(paid_col, due_col).alias("credited"),
        money.deposit_remaining(paid_col, due_col).alias("remaining"),
    )


def stated_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matter's stored department, converting empty strings to null."""
    department = text.blank_to_null("department").alias("department")
    return read_table(spark, data_dir, "matters").select("id", department)


def retyped_matters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each matter's client ID, dates and contract total to the legacy case system's types."""
    schema = {
        "id": TEXT,
        "client_id": BIGINT,
        "open_date": TIMESTAMP,
        "consulta_scheduled_date": DATE,
        "contract_total": "double",
    }
    matters = read_table(spark, data_dir, "matters")
    return conform_to_schema(
        matters, schema, client_id=parsing.parse_long("client_legacy_id")
    )


def case_client_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ID and name from each legacy case's client JSON as strings."""
    fields = (
        parsing.json_field("client", name).alias(f"client_{name}")
        for name in ("id", "name")
    )
    return read_table(spark, data_dir, "legacy_cases").select("id", *fields)
