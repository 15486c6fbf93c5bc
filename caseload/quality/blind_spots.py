"""Measure errors caused by the reports' business rules, so the practice can evaluate changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.dates import month_start
from caseload.functions.money import null_to_zero, total, sum_cents_as_dollars
from caseload.functions.rules import classify
from caseload.functions.text import valid_phone_key
from caseload.operators.joins import join_lookup
from caseload.operators.skew import HotKeys
from caseload.plans import ledger
from caseload.plans.contracts import contract_entries
from caseload.settings import REPORT_DEFAULTS, SYNC_DEFAULTS, ReportSettings
from caseload.sources.warehouse import Warehouse, read_table


def misstated_contracts(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Find sales contracts whose reported case amounts do not sum to the agreed price or deposit.

    Later cases of an unbundled contract each report its full price, even as their deposit, and a
    bundle without a case ending in ``-1`` reports nothing.
    """
    allocations = (
        contract_entries(read_table(spark, data_dir, "decisions"), settings)
        .filter(F.isnotnull("case_number"))
        .select(
            "decision_id",
            "case_number",
            null_to_zero("contract_price").alias("agreed_price"),
            null_to_zero("down_payment_amount").alias("agreed_deposit"),
            "contract_total",
            "opening_deposit",
        )
    )
    # A contract's cases share a decision_id, so one shuffle covers both distinct and groupBy.
    return (
        allocations.repartition("decision_id")
        .distinct()
        .groupBy("decision_id", "agreed_price", "agreed_deposit")
        .agg(
            F.count("*").alias("cases"),
            total("contract_total").alias("reported_price"),
            total("opening_deposit").alias("reported_deposit"),
        )
        .filter("reported_price <> agreed_price OR reported_deposit <> agreed_deposit")
    )


def doubtful_phone_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matters that the reports' exact phone join links to the wrong web form, or to none.

    ``reported_id`` is the form that the reports use. ``normalised_id`` is the first form with the
    same valid phone number after normalisation.
    """
    tables = Warehouse(spark, data_dir)

    def with_phone_keys(df: DataFrame, column: str) -> DataFrame:
        return df.select(
            "id", F.col(column).alias("phone"), valid_phone_key(column).alias("key")
        )

    forms = with_phone_keys(tables["submissions"], "phone_number")
    joined = matters = with_phone_keys(tables["matters"], "client_phone_number")
    for key, output_col in (("phone", "reported_id"), ("key", "normalised_id")):
        first_forms = forms.groupBy(key).agg(F.min("id").alias(output_col))
        joined = join_lookup(
            joined, first_forms, key, row_id="id", hot=HotKeys(matters, key)
        )

    finding = classify(
        [
            (F.isnull("reported_id"), "missed"),
            (F.isnull("normalised_id"), "not_a_real_number"),
        ],
        default="earlier_form_missed",
    )
    return joined.filter("reported_id IS DISTINCT FROM normalised_id").select(
        F.col("id").alias("matter_id"),
        "phone",
        "reported_id",
        "normalised_id",
        finding.alias("finding"),
    )


def stale_trust_deposits(
    spark: SparkSession,
    data_dir: str,
    *,
    first_open_date: date = SYNC_DEFAULTS.deposits_from
) -> DataFrame:
    """Find matters of any age whose stored opening-month deposits differ from the payment ledger.

    ``next_sync_fixes`` flags those opened on or after ``first_open_date``, which the sync updates.
    """
    tables = Warehouse(spark, data_dir)
    monthly_fees = ledger.monthly_fee_payments(tables["crm_payments"])
    stored = tables["matters"].selectExpr(
        "id AS matter_id", "open_date", "iolta_deposits_total AS stored_total"
    )
    return (
        stored.join(
            ledger.opening_month_deposits(tables["matters"], monthly_fees), "matter_id"
        )
        .filter(null_to_zero("stored_total") != null_to_zero("deposits"))
        .select(
            *stored.columns,
            F.col("deposits").alias("ledger_total"),
            (F.col("open_date") >= first_open_date).alias("next_sync_fixes"),
        )
    )


def late_billing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise by month the completed charges entered after month end, which its report missed."""
    charges = ledger.completed_charges(read_table(spark, data_dir, "billing"))
    days_late = F.datediff(F.to_date("created_at"), F.last_day("paid_on"))
    is_late = days_late > 0
    return (
        charges.filter(F.isnotnull("paid_on"))
        .groupBy(month_start("paid_on").alias("month"))
        .agg(
            sum_cents_as_dollars("cents").alias("collected"),
            F.count_if(is_late).alias("late_entries"),
            sum_cents_as_dollars(F.when(is_late, F.col("cents"))).alias("entered_late"),
            F.max(F.when(is_late, days_late)).alias("most_days_late"),
        )
    )
