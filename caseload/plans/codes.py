"""Names and labels from the staff and code lists in ``lookups``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.text import join_strict
from caseload.operators.joins import join_codes, match_any


def code_list(
    lookups: DataFrame, kind: str, *columns: str, **aliases: str
) -> DataFrame:
    """Select columns from the lookup entries of one ``kind``. ``aliases`` maps new names to columns."""
    aliased_cols = (F.col(column).alias(name) for name, column in aliases.items())
    return lookups.filter(F.col("kind") == kind).select(*columns, *aliased_cols)


def with_label(
    rows: DataFrame, lookups: DataFrame, kind: str, code_col: str, label_col: str
) -> DataFrame:
    """Look up ``code_col`` in a code list and add the matching name as ``label_col``."""
    return join_codes(
        rows,
        code_list(lookups, kind, "code", "name").toDF(code_col, label_col),
        code_col,
    )


def with_strategist_names(
    rows: DataFrame, lookups: DataFrame, **roles: str
) -> DataFrame:
    """Add a strategist's name per role. ``roles`` maps new columns to staff id columns."""
    return _with_role_names(
        rows, code_list(lookups, "strategist", "staff_id", "name"), roles
    )


def with_staff_names(
    rows: DataFrame, lookups: DataFrame, by: str, **roles: str
) -> DataFrame:
    """Add a staff member's full name per role. ``by`` is the join key: CRM user id or work e-mail.

    Rehired staff have multiple entries, so the minimum name is used to avoid join fan-out.
    """
    staff = code_list(lookups, "staff", by, "f_name", "l_name")
    staff_names = staff.groupBy(by).agg(F.min(join_strict(" ", "f_name", "l_name")))
    return _with_role_names(rows, staff_names, roles)


def with_specialist_email(rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add ``specialist_email``, matching on the staff id from the CRM or the legacy sales system."""
    staff = code_list(lookups, "staff", "staff_id", "crm_user_id", "work_email")
    join_keys = {"strategy_specialist": "crm_user_id", "consulted_by_id": "staff_id"}
    matched = match_any(rows, staff, join_keys, into="staff")
    return matched.withColumn("specialist_email", F.array_min("staff.work_email")).drop(
        "staff"
    )


def with_zip_offices(rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add an ``offices`` array of the entries matching either the person's or the matter's ZIP code."""
    office_zips = code_list(
        lookups, "office_zip", "zip_code", "office_code", zip_entry="code"
    )
    join_keys = {"zip_mailing": "zip_code", "client_zip_code": "zip_code"}
    return match_any(rows, office_zips, join_keys, into="offices")


def _with_role_names(
    rows: DataFrame, staff_names: DataFrame, roles: Mapping[str, str]
) -> DataFrame:
    for role, key in roles.items():
        rows = join_codes(rows, staff_names.toDF(key, role), key)
    return rows
