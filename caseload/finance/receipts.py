"""Cash receipts aggregated by month, case, cohort and client."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseload.functions.dates import month_start, calendar_months_between
from caseload.functions.money import (
    MONEY_TOTAL,
    decimal_to_cents,
    null_to_zero,
    to_dollars,
    total,
    sum_cents_as_dollars,
)
from caseload.functions.parsing import parse_long
from caseload.operators.running import running_sum, with_running_aggregates
from caseload.operators.skew import HotKeys
from caseload.operators.unions import union_by_name
from caseload.plans.cases import case_facts
from caseload.plans.ledger import completed_charges, paid_per_case, settled_payments
from caseload.sources.warehouse import Tables, Warehouse, read_table

LEGACY_LEDGER = "legacy"
CRM_LEDGER = "crm"
TRAILING_PERIOD = timedelta(days=30)


def receipts(billing: DataFrame, crm_payments: DataFrame) -> DataFrame:
    """Union the dated, collected payments of both systems as ``ledger``, ``month``, ``cents``."""
    settled = settled_payments(crm_payments).withColumn(
        "cents", decimal_to_cents("amount")
    )
    ledgers = (
        (LEGACY_LEDGER, completed_charges(billing), "paid_on"),
        (CRM_LEDGER, settled, "payment_date"),
    )
    return union_by_name(
        *(
            payments.filter(F.isnotnull(date_col)).select(
                F.lit(name).alias("ledger"),
                month_start(date_col).alias("month"),
                "cents",
            )
            for name, payments, date_col in ledgers
        )
    )


def monthly_cash_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly receipts for both ledgers, with year-to-date totals."""
    tables = Warehouse(spark, data_dir)
    return aggregate_monthly_receipts(
        receipts(tables["billing"], tables["crm_payments"])
    )


def aggregate_monthly_receipts(payments: DataFrame) -> DataFrame:
    """Sum :func:`receipts` by month, filling missing months with zero."""
    amounts = (
        sum_cents_as_dollars(F.when(F.col("ledger") == name, F.col("cents"))).alias(
            name
        )
        for name in (LEGACY_LEDGER, CRM_LEDGER)
    )
    monthly = payments.groupBy("month").agg(F.struct(*amounts).alias("amounts"))
    # The map has one entry per month, so its size depends on the date range, not the row count.
    month_spine = monthly.agg(
        F.map_from_entries(F.collect_list(F.struct("month", "amounts"))).alias(
            "by_month"
        ),
        F.min("month").alias("first"),
        F.max("month").alias("last"),
    ).withColumn("month", F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")))

    def get_ledger_amount(month: Column, ledger: str) -> Column:
        return null_to_zero(F.try_element_at("by_month", month)[ledger])

    def get_total(month: Column) -> Column:
        return get_ledger_amount(month, LEGACY_LEDGER) + get_ledger_amount(
            month, CRM_LEDGER
        )

    month = F.col("month")
    ytd_window = Window.partitionBy(F.year(month)).orderBy(month)
    change = F.when(
        month > F.col("first"), get_total(month) - get_total(F.add_months(month, -1))
    )
    return month_spine.select(
        month,
        get_ledger_amount(month, LEGACY_LEDGER).alias("legacy_amount"),
        get_ledger_amount(month, CRM_LEDGER).alias("crm_amount"),
        get_total(month).cast(MONEY_TOTAL).alias("total_amount"),
        F.sum(get_total(month))
        .over(ytd_window)
        .cast(MONEY_TOTAL)
        .alias("year_to_date"),
        change.cast(MONEY_TOTAL).alias("change_amount"),
    )


def billing_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative and trailing 30-day sums of completed charges per case and payment time."""
    return compute_running_totals(read_table(spark, data_dir, "billing"))


def compute_running_totals(billing: DataFrame) -> DataFrame:
    """Compute both totals as running sums, expiring charges from the trailing total after 30 days.

    A sliding window would re-aggregate its entire frame for every row.
    """
    charges = completed_charges(billing).filter(
        "case_id IS NOT NULL AND paid_on IS NOT NULL"
    )
    charges_by_timestamp = charges.groupBy("case_id", "paid_on").agg(
        F.count("*").alias("payments"), null_to_zero(F.sum("cents")).alias("cents")
    )
    is_expiry = F.col("leaves")
    expires_at = F.col("paid_on") + F.lit(TRAILING_PERIOD)
    events = charges_by_timestamp.withColumn(
        "leaves", F.explode(F.lit([False, True]))
    ).withColumn("paid_on", F.when(is_expiry, expires_at).otherwise(F.col("paid_on")))
    running_sums = {
        "running_total": running_sum(F.when(~is_expiry, F.col("cents"))),
        "trailing_30_days": running_sum(
            F.when(is_expiry, -F.col("cents")).otherwise(F.col("cents"))
        ),
    }
    return (
        with_running_aggregates(
            events,
            ["case_id"],
            "paid_on",
            running_sums,
            hot=HotKeys(charges, "case_id"),
        )
        .filter(~is_expiry)
        .select(
            "case_id",
            "paid_on",
            "payments",
            to_dollars("cents", MONEY_TOTAL).alias("amount"),
            *(to_dollars(name, MONEY_TOTAL).alias(name) for name in running_sums),
        )
    )


def collection_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly paying-case counts and collections, with cases cohorted by opening month."""
    tables = Warehouse(spark, data_dir)
    return aggregate_cohort_collections(tables["legacy_cases"], tables["billing"])


def aggregate_cohort_collections(
    legacy_cases: DataFrame, billing: DataFrame
) -> DataFrame:
    """Return one row per cohort and month with payments. Pre-opening payments count in month 0."""
    cases = legacy_cases.filter(F.isnotnull("created_at")).select(
        F.col("id").alias("case_id"), month_start("created_at").alias("cohort")
    )
    case_months = (
        completed_charges(billing.filter(F.isnotnull("paid_on")))
        .groupBy("case_id", month_start("paid_on").alias("month"))
        .agg(F.sum("cents").alias("cents"))
    )
    month_no = F.greatest(calendar_months_between("cohort", "month"), F.lit(0))
    cohort_months = (
        case_months.join(cases, "case_id")
        .groupBy("case_id", "cohort", month_no.alias("month_no"))
        .agg(F.sum("cents").alias("cents"))
        .groupBy("cohort", "month_no")
        .agg(
            F.count("*").alias("paying_cases"),
            sum_cents_as_dollars("cents").alias("collected"),
        )
    )
    cohort_sizes = cases.groupBy("cohort").agg(F.count("*").alias("cohort_cases"))
    running_total = F.sum("collected").over(
        Window.partitionBy("cohort").orderBy("month_no")
    )
    return cohort_months.join(cohort_sizes, "cohort").select(
        "cohort",
        "month_no",
        "cohort_cases",
        "paying_cases",
        F.expr("paying_cases / cohort_cases").alias("paying_share"),
        "collected",
        running_total.cast(MONEY_TOTAL).alias("collected_to_date"),
    )


def client_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known person's total payments on legacy cases and CRM matters."""
    return compute_lifetime_values(Warehouse(spark, data_dir))


def compute_lifetime_values(tables: Tables) -> DataFrame:
    """Aggregate payments per case and matter, then per person, to avoid join fan-out."""
    cases = (
        case_facts(tables["legacy_cases"])
        .join(paid_per_case(tables["billing"]), "case_id", "left")
        .selectExpr("client_ref AS person_id", "case_id", "paid AS legacy_paid")
    )
    paid_per_matter = (
        settled_payments(tables["crm_payments"])
        .groupBy("matter_id")
        .agg(total("amount").alias("crm_paid"))
    )
    matters = (
        tables["matters"]
        .select(
            F.col("id").alias("matter_id"),
            parse_long("client_legacy_id").alias("person_id"),
        )
        .join(paid_per_matter, "matter_id", "left")
    )
    per_person = (
        union_by_name(cases, matters)
        .groupBy("person_id")
        .agg(
            F.count("case_id").alias("case_count"),
            F.count("matter_id").alias("matter_count"),
            total("legacy_paid").alias("legacy_paid"),
            total("crm_paid").alias("crm_paid"),
        )
    )
    return (
        tables["people"]
        .selectExpr("id AS person_id")
        .join(per_person, "person_id", "left")
        .fillna(0)
        .withColumn("total_paid", F.expr("legacy_paid + crm_paid").cast(MONEY_TOTAL))
        .withColumn("returning_client", F.expr("case_count > 0 AND matter_count > 0"))
    )
