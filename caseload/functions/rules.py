"""Business rules shared across reports."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseload.functions import ColumnOrName, as_column
from caseload.functions.dates import local_date

# Consultation outcome codes.
CONVERTED = 1
INFORMATIVE = 2
DOES_NOT_QUALIFY = 3
MISSED = 4
AWAITING_DEPOSIT = 6
NOT_CONVERTED = 7

# Outcome labels used in reports and by analysts in the CRM.
OUTCOME_LABELS = {
    CONVERTED: "Converted to contract",
    INFORMATIVE: "Informative Consultation",
    DOES_NOT_QUALIFY: "Does not qualify",
    MISSED: "Missed Consultation",
    NOT_CONVERTED: "Not converted",
}

FAMILY = "Family"
REMOVAL = "Removal"
VIRTUAL_OFFICE = "VIRTUAL"


def flag(condition: ColumnOrName) -> Column:
    """Return the condition with null replaced by false."""
    return F.coalesce(condition, F.lit(False))


def classify(rules: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, or ``default``."""
    expr = None
    for condition, value in rules:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def map_values(
    column: ColumnOrName, mapping: Mapping, default: object = None
) -> Column:
    """Look up each value in ``mapping``, returning ``default`` for unmapped values and nulls."""
    column = as_column(column)
    return classify(((column == key, value) for key, value in mapping.items()), default)


def infer_department(
    department: ColumnOrName, case_type: ColumnOrName, sub_type: ColumnOrName
) -> Column:
    """Return a matter's department, inferring it from the case type and subtype when null."""
    sub_type = as_column(sub_type)
    is_victim_visa = (sub_type == "T-visa") | sub_type.startswith("U-visa")
    inferred = classify(
        [(as_column(case_type) == "VAWA", FAMILY), (is_victim_visa, REMOVAL)]
    )
    return F.coalesce(department, inferred)


def is_first_case(case_number: ColumnOrName) -> Column:
    """Check whether a case number is the first in its contract."""
    return as_column(case_number).endswith("-1")


def bundle_share(
    amount: ColumnOrName,
    case_number: ColumnOrName,
    is_bundle: ColumnOrName,
    price: ColumnOrName,
) -> Column:
    """Allocate a contract amount to a case without double-counting bundles.

    The first case gets ``amount``. A later case that was sold separately gets the full contract
    price, regardless of which amount is requested. All other cases get zero.
    """
    is_first = is_first_case(case_number)
    is_standalone = ~is_first & ~as_column(is_bundle)
    return classify(
        [(is_first, as_column(amount)), (is_standalone, as_column(price))], default=0
    )


def first_case_only(amount: ColumnOrName, client_case_count: ColumnOrName) -> Column:
    """Return the amount, or zero if the case is known not to be the client's first."""
    return F.when(as_column(client_case_count) != 1, 0).otherwise(as_column(amount))


def credited_office(
    office: ColumnOrName,
    opened_at: ColumnOrName,
    launch_dates: Mapping[str, date | None],
) -> Column:
    """Return the case's office if it had launched when the case opened, else the virtual office."""
    office = as_column(office)
    opened_on = as_column(opened_at).cast("date")
    has_launched = {
        code: F.lit(True) if launch_date is None else opened_on >= launch_date
        for code, launch_date in launch_dates.items()
    }
    return F.when(map_values(office, has_launched, default=False), office).otherwise(
        VIRTUAL_OFFICE
    )


def cutover_date(
    signed_on: ColumnOrName,
    opened_on: ColumnOrName,
    fallback: ColumnOrName,
    cutover: date,
) -> Column:
    """Return ``signed_on`` for a matter signed and opened before the cutover, else ``fallback``."""
    signed_on = as_column(signed_on)
    is_before_cutover = (signed_on < cutover) & (as_column(opened_on) < cutover)
    return F.when(is_before_cutover, signed_on).otherwise(as_column(fallback))


def consultation_date(time_zone: str) -> Column:
    """Return an intake's local consultation date from its converted, scheduled or created date."""
    scheduled_at = F.coalesce("consulta_scheduled_date", "created_date")
    return local_date(F.nvl2("matter_id", "converted_date", scheduled_at), time_zone)


def intake_outcome(has_matter: Column) -> tuple[Column, Column]:
    """Return an intake's outcome code and label. A matter or a "does not qualify" flag overrides
    the analyst's status, which is otherwise used as the label even when it has no code.
    """
    analyst_codes = {
        OUTCOME_LABELS[code]: code for code in (INFORMATIVE, MISSED, NOT_CONVERTED)
    }
    analyst_status = F.col("strategy_analyst_status")
    override_code = classify(
        [(has_matter, CONVERTED), (F.col("dnq"), DOES_NOT_QUALIFY)]
    )
    return (
        F.coalesce(override_code, map_values(analyst_status, analyst_codes)),
        map_values(override_code, OUTCOME_LABELS, default=analyst_status),
    )


def decision_outcome(
    status_id: ColumnOrName, label: ColumnOrName, has_case: Column
) -> Column:
    """Return a decision's label, treating "awaiting deposit" as converted once a case exists."""
    is_converted = (as_column(status_id) == AWAITING_DEPOSIT) & has_case
    return F.when(is_converted, OUTCOME_LABELS[CONVERTED]).otherwise(as_column(label))


def resolve_submission_id(
    short_match: ColumnOrName, long_match: ColumnOrName, placeholder: int
) -> Column:
    """Resolve an intake's submission id. A match on the short id alone is not trusted."""
    return F.nvl2(
        short_match, F.nvl2(long_match, short_match, F.lit(placeholder)), long_match
    )
