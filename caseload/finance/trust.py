"""Client trust account analyses: deposit payoff and aging, reconciliation and audit sampling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseload.functions.dates import month_start
from caseload.functions.money import MONEY_TOTAL, deposit_remaining, null_to_zero, total
from caseload.functions.rules import classify
from caseload.functions.text import blank_to_null
from caseload.operators.picks import top_per_key
from caseload.plans.ledger import fee_payments, settled_payments
from caseload.settings import REPORT_DEFAULTS
from caseload.sources.warehouse import Warehouse, read_table

# Inclusive upper bound of each aging bucket, in days.
AGING_BUCKETS = {"0-30": 30, "31-60": 60, "61-90": 90}
OLDEST_BUCKET = "91+"


def deposit_payoff_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date each matter's deposit was first paid in full, ignoring later refunds."""
    tables = Warehouse(spark, data_dir)
    return find_payoff_dates(tables["matters"], tables["crm_payments"])


def find_payoff_dates(matters: DataFrame, crm_payments: DataFrame) -> DataFrame:
    """Find payoff dates from daily totals, limiting each matter's window to one row per day."""
    daily_totals = (
        fee_payments(
            crm_payments.filter("amount IS NOT NULL AND payment_date IS NOT NULL")
        )
        .groupBy("matter_id", "payment_date")
        .agg(total("amount").alias("amount"))
    )
    running_total = F.sum("amount").over(
        Window.partitionBy("matter_id").orderBy("payment_date")
    )
    fully_paid_on = F.when(F.col("paid_so_far") >= F.col("due"), F.col("payment_date"))
    return (
        _get_deposits_due(matters)
        .join(
            daily_totals.withColumn("paid_so_far", running_total), "matter_id", "left"
        )
        .groupBy("matter_id", "due", "open_date")
        .agg(
            total("amount").alias("paid_total"),
            F.min(fully_paid_on).alias("paid_off_on"),
        )
        .withColumn("days_to_pay", F.datediff("paid_off_on", "open_date"))
        .drop("open_date")
    )


def deposit_aging(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DEFAULTS.last_sync
) -> DataFrame:
    """Return deposits outstanding on ``as_of``, grouped by department and matter age bucket."""
    tables = Warehouse(spark, data_dir)
    return compute_deposit_aging(tables["matters"], tables["crm_payments"], as_of)


def compute_deposit_aging(
    matters: DataFrame, crm_payments: DataFrame, as_of: date
) -> DataFrame:
    """Compute deposit aging, excluding matters opened and payments made after ``as_of``."""
    days_open = F.datediff(F.lit(as_of), "open_date")
    bucket = classify(
        ((days_open <= max_days, name) for name, max_days in AGING_BUCKETS.items()),
        OLDEST_BUCKET,
    )
    department = F.coalesce(blank_to_null("department"), F.lit("unknown"))
    return (
        _get_deposits_due(matters.filter(F.col("open_date") <= as_of))
        .join(_sum_fees_paid_as_of(crm_payments, as_of), "matter_id", "left")
        .withColumn("remainder", deposit_remaining("paid", "due"))
        .filter("remainder > 0")
        .groupBy(department.alias("department"), bucket.alias("bucket"))
        .agg(
            F.count("*").alias("matter_count"),
            total("remainder").alias("outstanding"),
            F.max(days_open).alias("oldest_days"),
        )
    )


def trust_reconciliation(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DEFAULTS.last_sync
) -> DataFrame:
    """Report matters whose recorded fee payments differ from the ledger, and orphaned payments."""
    tables = Warehouse(spark, data_dir)
    return reconcile(tables["matters"], tables["crm_payments"], as_of)


def reconcile(matters: DataFrame, crm_payments: DataFrame, as_of: date) -> DataFrame:
    """Return one row per discrepancy. ``as_of`` should be the date the matters were last synced."""
    recorded = matters.selectExpr(
        "id AS matter_id", "matter_fee_paid", "true AS stored"
    )
    difference = (null_to_zero("matter_fee_paid") - null_to_zero("paid")).cast(
        MONEY_TOTAL
    )
    finding = classify(
        [
            (F.isnull("stored"), "unknown_matter"),
            (difference > 0, "overstated"),
            (difference < 0, "understated"),
        ]
    )
    return (
        recorded.join(_sum_fees_paid_as_of(crm_payments, as_of), "matter_id", "full")
        .select(
            "matter_id",
            null_to_zero("matter_fee_paid").alias("recorded"),
            null_to_zero("paid").alias("ledger_total"),
            difference.alias("difference"),
            null_to_zero("payments").alias("payments"),
            finding.alias("finding"),
        )
        .filter(F.isnotnull("finding"))
    )


def trust_audit_sample(
    spark: SparkSession, data_dir: str, *, per_month: int = 50, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of settled payments per month, with population sizes."""
    return sample_by_month(read_table(spark, data_dir, "crm_payments"), per_month, seed)


def sample_by_month(crm_payments: DataFrame, per_month: int, seed: int) -> DataFrame:
    """Sample by a seeded hash of the id, so row order and redelivery do not affect the result."""
    payments = settled_payments(crm_payments.filter(F.isnotnull("payment_date")))
    payments = payments.withColumn("month", month_start("payment_date"))
    sort_keys = [F.xxhash64(F.lit(seed), "id"), "id"]
    population_sizes = payments.groupBy("month").agg(F.count("*").alias("population"))
    return (
        top_per_key(payments, ["month"], sort_keys, per_month)
        .join(population_sizes, "month")
        .select("id", "month", "matter_id", "amount", "population")
    )


def _get_deposits_due(matters: DataFrame) -> DataFrame:
    return matters.filter("initial_deposit_total > 0").selectExpr(
        "id AS matter_id", "initial_deposit_total AS due", "open_date", "department"
    )


def _sum_fees_paid_as_of(crm_payments: DataFrame, as_of: date) -> DataFrame:
    return (
        fee_payments(
            crm_payments.filter(
                F.isnotnull("matter_id") & (F.col("payment_date") <= as_of)
            )
        )
        .groupBy("matter_id")
        .agg(total("amount").alias("paid"), F.count("*").alias("payments"))
    )
