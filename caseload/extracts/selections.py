"""Extracts that return the rows passing each of the jobs' filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.rules import is_first_case
from caseload.functions.text import contains_any
from caseload.plans.cases import file_reviews
from caseload.plans.contracts import case_entries
from caseload.plans.ledger import fee_payments
from caseload.settings import (
    REPORT_DEFAULTS,
    SYNC_DEFAULTS,
    ReportSettings,
    SyncSettings,
)
from caseload.sources.crm_export import INTAKE, read_records
from caseload.sources.warehouse import Warehouse, read_table
from caseload.sync.deposits import is_recent_matter
from caseload.sync.records import INTAKE_SYNC, is_imported
from caseload.sync.repairs import (
    ADDRESS_COLUMNS,
    has_damaged_address,
    is_in_id_repair_period,
)


def settled_fee_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settled CRM payments for matter fees, which count as trust deposits."""
    return fee_payments(read_table(spark, data_dir, "crm_payments"))


def recent_matters(
    spark: SparkSession, data_dir: str, *, settings: SyncSettings = SYNC_DEFAULTS
) -> DataFrame:
    """Return the matters whose trust deposits are recomputed, with their current stored totals."""
    matters = read_table(spark, data_dir, "matters")
    recent = matters.filter(is_recent_matter(settings))
    return recent.select("id", "open_date", "iolta_deposits_total")


def id_repair_candidates(
    spark: SparkSession, data_dir: str, *, settings: SyncSettings = SYNC_DEFAULTS
) -> DataFrame:
    """Return the submissions in the CRM ID backfill period, with their current CRM IDs."""
    submissions = read_table(spark, data_dir, "submissions").filter(
        is_in_id_repair_period(settings)
    )
    return submissions.select(
        "id", "form_filled_date", "crm_intake_id", "crm_account_id"
    )


def real_client_records(
    spark: SparkSession, data_dir: str, *, settings: SyncSettings = SYNC_DEFAULTS
) -> DataFrame:
    """Return exported intake records, excluding those with a test or training client name."""
    records = read_records(
        read_table(spark, data_dir, "crm_pages"), INTAKE.only("client_name")
    )
    is_real = (F.col("record_no") > 0) & ~contains_any(
        "client_name", settings.test_name_tokens
    )
    return records.filter(is_real).select("page_id", "record_no", "id", "client_name")


def matters_from_intakes(
    spark: SparkSession, data_dir: str, *, settings: SyncSettings = SYNC_DEFAULTS
) -> DataFrame:
    """Return stored matters that have an intake ID, excluding those known to be imported."""
    matters = read_table(spark, data_dir, "matters")
    intake_matters = matters.filter(F.isnotnull("intake_id") & ~is_imported(settings))
    return intake_matters.select("id", "intake_id", "created_by_id")


def eligible_intake_records(
    spark: SparkSession, data_dir: str, *, settings: SyncSettings = SYNC_DEFAULTS
) -> DataFrame:
    """Return the exported intake records that pass the sync's validation and filters."""
    records = INTAKE_SYNC.judge(
        read_table(spark, data_dir, "crm_pages"), settings
    ).filter("kept")
    return records.select(
        "page_id", "record_no", "id", "client_status", "consulta_qa_status"
    )


def damaged_addresses(
    spark: SparkSession, data_dir: str, *, settings: SyncSettings = SYNC_DEFAULTS
) -> DataFrame:
    """Return the submissions selected for address repair because their street equals their city."""
    submissions = read_table(spark, data_dir, "submissions")
    repair_candidates = submissions.filter(has_damaged_address(settings))
    return repair_candidates.select("id", "crm_intake_id", *ADDRESS_COLUMNS)


def eligible_file_reviews(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Return all new-file reviews considered when determining each case's paralegal."""
    tables = Warehouse(spark, data_dir)
    return file_reviews(tables["legacy_cases"], tables["lookups"], settings)


def first_cases_of_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case entries whose number ends in ``-1``, which are allocated the contract amounts."""
    entries = case_entries(read_table(spark, data_dir, "decisions"))
    return entries.filter(is_first_case("case_number")).select(
        "decision_id", "case_number"
    )
