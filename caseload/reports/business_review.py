"""Business review reports that combine an archived snapshot of contracts with current matters."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.dates import age_years, month_label
from caseload.functions.money import MONEY, total
from caseload.operators.unions import conform_to_schema, union_by_name, union_distinct
from caseload.plans import contracts
from caseload.plans.leads import is_contract
from caseload.reports.contract_list import legacy_contract_rows, matter_rows
from caseload.settings import REPORT_DEFAULTS, ReportSettings
from caseload.sources.schemas import DATE, INT, TEXT
from caseload.sources.snapshots import SnapshotTable
from caseload.sources.warehouse import Tables, Warehouse

CONTRACT_ARCHIVE = "contract_archive"
SUMMARY_ARCHIVE = "contract_summary_archive"
SUBTOTAL = "all"

_SUMMARY_LAYOUT = {
    "case_ref": TEXT,
    "recorded_date": DATE,
    "case_type": TEXT,
    "contract_total": MONEY,
    "age": INT,
}


def report_business_review(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    *,
    settings: ReportSettings = REPORT_DEFAULTS,
) -> DataFrame:
    """Return archived legacy contracts and one row per current matter, in the contract list schema.

    The first run writes the two legacy generations to ``contract_archive`` in ``target_dir``.
    Later runs read that archive instead of rebuilding it from the legacy tables.
    """
    warehouse = Warehouse.for_writing(spark, data_dir, target_dir)
    archive = get_or_create_archive(
        warehouse.table(CONTRACT_ARCHIVE),
        lambda: legacy_contract_rows(warehouse, settings),
    )
    return business_review(archive, warehouse, settings)


def business_review(
    archive: DataFrame, tables: Tables, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Union an already deduplicated archive with current matters, dropping only exact duplicates.

    Unlike the contract list, the review also infers the department when it is an empty string, and
    falls back to the legacy sales system whenever a matter's specialist name is null.
    """
    current_matters = matter_rows(
        tables,
        settings,
        department="review_department",
        sd_strategy_specialist="review_specialist",
    )
    # Only archived matters can duplicate a current row, so the other rows skip the shuffle.
    is_matter = F.isnotnull("crm_account_id")
    return archive.filter(~is_matter).unionByName(
        union_distinct(archive.filter(is_matter), current_matters)
    )


def get_or_create_archive(
    archive: SnapshotTable, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Read the archive's current snapshot, or build and publish one if none exists."""
    return archive.read() if archive.current() else archive.publish(build_fn())


def archive_live_union(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    *,
    settings: ReportSettings = REPORT_DEFAULTS,
) -> DataFrame:
    """Union the contracts archived at the cutover with all matters in a five-column summary.

    The archive holds the client list and pre-cutover matters, with client ages as of the day before
    the cutover. An archived matter therefore appears twice once its client's age changes.
    """
    warehouse = Warehouse.for_writing(spark, data_dir, target_dir)
    matters = warehouse["matters"]
    cutover = settings.signing_cutover

    def build_archive() -> DataFrame:
        client_list_df = contracts.client_list(warehouse["legacy_contracts"], settings)
        pre_cutover_matters = matters.filter(F.col("open_date") < cutover)
        return union_by_name(
            conform_to_schema(
                client_list_df,
                _SUMMARY_LAYOUT,
                case_ref="case_number",
                recorded_date="signing_date",
                age=None,
            ),
            _matter_summaries(pre_cutover_matters, as_of=cutover - timedelta(days=1)),
        )

    archive = get_or_create_archive(warehouse.table(SUMMARY_ARCHIVE), build_archive)
    return union_distinct(archive, _matter_summaries(matters, settings.as_of))


def _matter_summaries(matters: DataFrame, as_of: date) -> DataFrame:
    age = age_years("client_dob", as_of)
    return conform_to_schema(
        matters, _SUMMARY_LAYOUT, case_ref="id", recorded_date="open_date", age=age
    )


def monthly_business_review(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Aggregate signed contract counts, value and initial payments by month and generation.

    Subtotal rows use ``'all'`` for the month, generation or both. Undated contracts are excluded.
    """
    monthly_totals = (
        signed_contracts(Warehouse(spark, data_dir), settings)
        .groupBy(month_label("day").alias("month"), "generation")
        .agg(
            F.count("*").alias("contracts"),
            total("value").alias("value"),
            total("initial_payment").alias("initial_payment"),
        )
    )
    # Cube the pre-aggregated totals to avoid expanding every contract row per grouping set.
    return (
        monthly_totals.cube("month", "generation")
        .agg(
            F.sum("contracts").alias("contracts"),
            total("value").alias("contract_value"),
            total("initial_payment").alias("initial_payments"),
        )
        .fillna(SUBTOTAL)
    )


def signed_contracts(tables: Tables, settings: ReportSettings) -> DataFrame:
    """Return one row per dated contract (not per case) with its value and initial payment.

    Decisions without cases are excluded because, since the CRM migration, their contracts are
    recorded as matters.
    """
    decisions = tables["decisions"].filter(
        is_contract(settings) & (F.size("case_numbers") > 0)
    )
    client_list_df = contracts.client_list(
        tables["legacy_contracts"].distinct(), settings
    )
    dfs_by_generation = {
        contracts.DECISION: decisions.select(
            "signing_date", "contract_price", "down_payment_received"
        ),
        contracts.CLIENT_LIST: client_list_df.select(
            "signing_date", "contract_total", "initial_payment"
        ),
        contracts.MATTER: tables["matters"].select(
            "open_date", "contract_total", "initial_deposit_paid"
        ),
    }
    labelled_dfs = (
        df.toDF("day", "value", "initial_payment").withColumn(
            "generation", F.lit(generation)
        )
        for generation, df in dfs_by_generation.items()
    )
    return union_by_name(*labelled_dfs).filter(F.isnotnull("day"))
