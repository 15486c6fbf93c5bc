"""The two payment ledgers: ``billing`` from the legacy case system and ``crm_payments``.

Payments are always aggregated per case or matter before any join. This prevents join fan-out from
inflating amounts and avoids skew on the catch-all case.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.dates import month_start
from caseload.functions.money import (
    MONEY_TOTAL,
    null_to_zero,
    to_cents,
    sum_cents_as_dollars,
)
from caseload.functions.text import is_one_of

# Billing statuses, matched exactly.
COMPLETED = "COMPLETED"
FAILED = "FAILED"

# CRM statuses and invoice types, matched case-insensitively.
SETTLED_STATUSES = ("Completed", "Success")
MATTER_FEE = "Matter Fee"
FILING_FEE = "Filing Fee"


def has_status(status: str) -> Column:
    """Return whether a billing row has exactly the given status."""
    return F.col("payment_status") == status


def is_invoice(invoice_type: str) -> Column:
    """Return whether a CRM payment has the given invoice type."""
    return is_one_of("invoice_type", [invoice_type])


def charges(billing: DataFrame) -> DataFrame:
    """Replace the floating-point billing ``amount`` with integer ``cents``."""
    return billing.withColumn("cents", to_cents("amount")).drop("amount")


def completed_charges(billing: DataFrame) -> DataFrame:
    """Return completed charges. Billing has no primary key, so duplicate rows are kept."""
    return charges(billing.filter(has_status(COMPLETED)))


def paid_per_case(billing: DataFrame) -> DataFrame:
    """Sum completed charges as ``paid`` for each ``case_id`` that has at least one."""
    total_paid = sum_cents_as_dollars("cents").alias("paid")
    return completed_charges(billing).groupBy("case_id").agg(total_paid)


def first_payment_per_case(billing: DataFrame) -> DataFrame:
    """Return ``first_paid_on`` per ``case_id``: the earliest payment attempt time, any status."""
    return billing.groupBy("case_id").agg(F.min("paid_on").alias("first_paid_on"))


def case_collections(cases: DataFrame, billing: DataFrame) -> DataFrame:
    """Aggregate completed charges per case, both overall and within its opening window.

    ``paid`` is the overall total; ``payments`` and ``takings`` are the window's count and total.
    ``window_start`` is the start of the month in which the first completed charge was entered.
    ``window_end`` is 00:00 on the last day of the month in which the case opened.
    """

    def get_window_end(timestamp_col: str) -> Column:
        return F.last_day(timestamp_col).cast("timestamp_ntz")

    # Window bounds align with bucket boundaries, so each bucket is fully inside or fully outside.
    bucket_keys = [
        month_start("paid_on"),
        F.col("paid_on") <= get_window_end("paid_on"),
    ]
    buckets = (
        completed_charges(billing)
        .groupBy("case_id", *bucket_keys)
        .agg(
            F.max("paid_on").alias("paid_on"),
            F.min("created_at").alias("entered_at"),
            F.count("*").alias("payments"),
            F.sum("cents").alias("cents"),
        )
    )
    first_entered = F.min("entered_at").over(Window.partitionBy("case_id"))
    in_window = F.col("paid_on").between(F.col("window_start"), F.col("window_end"))
    return (
        cases.select("case_id", get_window_end("case_created_at").alias("window_end"))
        .join(
            buckets.withColumn(
                "window_start", month_start(first_entered).cast("timestamp_ntz")
            ),
            "case_id",
            "left",
        )
        .groupBy("case_id", "window_start", "window_end")
        .agg(
            null_to_zero(F.sum(F.when(in_window, F.col("payments")))).alias("payments"),
            sum_cents_as_dollars(F.when(in_window, F.col("cents"))).alias("takings"),
            sum_cents_as_dollars("cents").alias("paid"),
        )
    )


def settled_payments(crm_payments: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated settled CRM payments: id, matter, amount, date and ``extra_cols``."""
    settled = crm_payments.filter(is_one_of("status", SETTLED_STATUSES))
    return settled.select(
        "id", "matter_id", "amount", "payment_date", *extra_cols
    ).distinct()


def fee_payments(crm_payments: DataFrame) -> DataFrame:
    """Return settled matter fee payments, which go to the client trust account."""
    return settled_payments(crm_payments.filter(is_invoice(MATTER_FEE)))


def monthly_fee_payments(crm_payments: DataFrame) -> DataFrame:
    """Aggregate dated fee payments per matter and month. Supports streaming input."""
    return (
        fee_payments(
            crm_payments.filter("matter_id IS NOT NULL AND payment_date IS NOT NULL")
        )
        .groupBy("matter_id", month_start("payment_date").alias("month"))
        .agg(
            F.count("*").alias("payments"),
            F.sum("amount").alias("amount"),
            F.max("payment_date").alias("last_payment_date"),
        )
    )


def opening_month_deposits(matters: DataFrame, monthly_fees: DataFrame) -> DataFrame:
    """Sum the fees paid by the end of the opening month for each matter with an ``open_date``.

    ``monthly_fees`` is the output of :func:`monthly_fee_payments`. ``deposits`` is zero if there
    are no payments, but null if there are payments and all their amounts are null.
    """
    within_cutoff = F.col("month") <= F.col("open_date")
    payment_count = null_to_zero(F.sum(F.when(within_cutoff, F.col("payments"))))
    deposits = F.when(payment_count == 0, 0).otherwise(
        F.sum(F.when(within_cutoff, F.col("amount")))
    )
    return (
        matters.filter(F.isnotnull("open_date"))
        .select(F.col("id").alias("matter_id"), "open_date")
        .join(monthly_fees, "matter_id", "left")
        .groupBy("matter_id")
        .agg(
            payment_count.alias("payments"),
            deposits.cast(MONEY_TOTAL).alias("deposits"),
            F.max(F.when(within_cutoff, F.col("last_payment_date"))).alias(
                "last_payment_date"
            ),
        )
    )
