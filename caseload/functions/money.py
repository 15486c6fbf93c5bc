"""Column expressions for exact monetary arithmetic.

Results are decimals. The billing ledger is grouped and summed as integer cents, which is
several times faster and supports totals of up to 9e16 dollars.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseload.functions import ColumnOrName, as_column

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def to_cents(dollars: ColumnOrName) -> Column:
    """Round a float amount's decimal representation half-up to integer cents; null if not finite."""
    dollars = as_column(dollars)
    rounded_cents = F.rint(dollars * 100)
    # Fast path: nearly all amounts are already whole cents and can skip the slow decimal cast.
    is_whole_cents = (rounded_cents / 100 == dollars) & (F.abs(dollars) < 1e13)
    cents_via_decimal = decimal_to_cents(dollars.try_cast(MONEY))
    return F.when(is_whole_cents, rounded_cents.cast("bigint")).otherwise(
        cents_via_decimal
    )


def decimal_to_cents(amount: ColumnOrName) -> Column:
    """Convert a decimal dollar amount to integer cents."""
    return (as_column(amount) * 100).cast("bigint")


def to_dollars(cents: ColumnOrName, data_type: str = MONEY) -> Column:
    """Convert cents to a decimal dollar amount."""
    return (as_column(cents) * F.lit(Decimal("0.01"))).cast(data_type)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with zero, preserving the value's type."""
    return F.coalesce(value, F.lit(0))


def total(amount: ColumnOrName) -> Column:
    """Aggregate amounts into an exact sum, returning zero for empty or all-null input."""
    return null_to_zero(F.sum(amount)).cast(MONEY_TOTAL)


def sum_cents_as_dollars(cents: ColumnOrName) -> Column:
    """Aggregate like :func:`total`, taking cents and returning dollars."""
    return to_dollars(null_to_zero(F.sum(cents)), MONEY_TOTAL)


def deposit_credited(paid: ColumnOrName, due: ColumnOrName) -> Column:
    """Return the amount paid, capped at the deposit due. Nulls are treated as zero."""
    return F.least(null_to_zero(paid), null_to_zero(due)).cast(MONEY_TOTAL)


def deposit_remaining(paid: ColumnOrName, due: ColumnOrName) -> Column:
    """Return the outstanding deposit balance. Nulls are treated as zero."""
    return (null_to_zero(due) - deposit_credited(paid, due)).cast(MONEY_TOTAL)
