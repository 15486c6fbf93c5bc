"""Client receivables: outstanding balances against full contract values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions import ColumnOrName
from caseload.functions.money import MONEY_TOTAL, total, sum_cents_as_dollars
from caseload.functions.text import blank_to_null, display_case_number, trim_dashes
from caseload.operators.unions import union_by_name
from caseload.plans.contracts import client_list
from caseload.plans.leads import is_contract
from caseload.plans.ledger import completed_charges, fee_payments
from caseload.settings import REPORT_DEFAULTS, ReportSettings
from caseload.sources.warehouse import Tables, Warehouse


def client_receivables(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Return contract totals, payments and balance per client account across all source systems.

    An account is the part of a case number before the dash. Contracts entered twice or migrated
    to a newer system are deduplicated. The balance is negative if the client has overpaid.
    """
    tables = Warehouse(spark, data_dir)
    entries = union_by_name(
        get_contract_values(tables, settings), get_payments_by_case_number(tables)
    )
    return (
        entries.groupBy(F.substring_index("number", "-", 1).alias("account"))
        .agg(
            F.count("is_contract").alias("contracts"),
            total("value").alias("contract_value"),
            total("paid").alias("paid"),
            (total("value") - total("paid")).cast(MONEY_TOTAL).alias("balance"),
            F.max("last_paid_on").alias("last_paid_on"),
        )
        .filter("contracts > 0")
    )


def get_contract_values(tables: Tables, settings: ReportSettings) -> DataFrame:
    """Return the max ``value`` per contract ``number`` from the newest system that has a value."""
    sales_contracts = tables["decisions"].filter(is_contract(settings))
    sources_oldest_first = (
        client_list(tables["legacy_contracts"], settings).select(
            "case_number", "contract_total"
        ),
        sales_contracts.select(
            F.array_min("case_numbers.case_number"), "contract_price"
        ),
        tables["matters"].select(display_case_number("display_name"), "contract_total"),
    )
    ranked_sources = (
        df.toDF("written", "value").withColumn("system", F.lit(rank))
        for rank, df in enumerate(sources_oldest_first)
    )
    preferred_record = F.max(F.when(F.isnotnull("value"), F.struct("system", "value")))
    return (
        union_by_name(*ranked_sources)
        .groupBy(_normalize_case_number("written"))
        .agg(preferred_record["value"].alias("value"), F.lit(True).alias("is_contract"))
        .dropna(subset="number")
    )


def get_payments_by_case_number(tables: Tables) -> DataFrame:
    """Return ``number``, ``paid`` and ``last_paid_on`` per legacy case or matter with payments."""

    def get_last_paid_on(amount_col: str, time_col: str) -> Column:
        return (
            F.max(F.when(F.col(amount_col) > 0, F.col(time_col)))
            .cast("date")
            .alias("last_paid_on")
        )

    charges = completed_charges(tables["billing"]).groupBy(F.col("case_id").alias("id"))
    charges = charges.agg(
        sum_cents_as_dollars("cents").alias("paid"),
        get_last_paid_on("cents", "paid_on"),
    )
    fees = fee_payments(tables["crm_payments"]).groupBy(F.col("matter_id").alias("id"))
    fees = fees.agg(
        total("amount").alias("paid"), get_last_paid_on("amount", "payment_date")
    )
    cases = tables["legacy_cases"].select(
        "id", _normalize_case_number("case_number_identifier")
    )
    matters = tables["matters"].select(
        "id", _normalize_case_number(display_case_number("display_name"))
    )
    return union_by_name(
        cases.join(charges, "id").drop("id"), matters.join(fees, "id").drop("id")
    )


def _normalize_case_number(raw_number: ColumnOrName) -> Column:
    """Remove spaces and leading or trailing dashes so case numbers match across systems."""
    return blank_to_null(trim_dashes(F.replace(raw_number, F.lit(" ")))).alias("number")
