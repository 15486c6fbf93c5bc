"""DuckDB reference SQL for the audit rows of an initial nightly run."""

from caseload.sync.deposits_sql import SYNC_MONTH_END_DEPOSITS
from caseload.sync.records_sql import SYNC_INTAKES, SYNC_MATTERS
from caseload.sync.repairs_sql import REPAIR_ADDRESSES, REPAIR_CRM_IDS


def _build_audit_sql(
    step_no: int, job: str, target: str, baseline: str, columns: str
) -> str:
    diff_sql = f"(SELECT {columns} FROM {job} EXCEPT SELECT {columns} FROM {baseline})"
    return f"""
    SELECT {step_no} AS step_no, '{job}' AS job, '{target}' AS target,
           (SELECT count(*) FROM {baseline}) AS rows_before,
           (SELECT count(*) FROM {job}) AS rows_after,
           count(*) FILTER (NOT existed) AS rows_inserted, count(*) FILTER (existed) AS rows_changed
    FROM (SELECT id IN (SELECT id FROM {baseline}) AS existed FROM {diff_sql})"""


_ADDRESS_COLUMNS = "id, street_address, street_address_2, city, state, zip_code"
_AUDIT_QUERIES = (
    _build_audit_sql(1, "sync_intakes", "intakes", "intakes", "*"),
    _build_audit_sql(2, "sync_matters", "matters", "matters", "*"),
    _build_audit_sql(
        3,
        "sync_month_end_deposits",
        "matters",
        "sync_matters",
        "id, iolta_deposits_total",
    ),
    _build_audit_sql(
        4,
        "repair_crm_ids",
        "submissions",
        "submissions",
        "id, crm_intake_id, crm_account_id",
    ),
    _build_audit_sql(
        5, "repair_addresses", "submissions", "relinked", _ADDRESS_COLUMNS
    ),
)

NIGHTLY_REFRESH = f"""
WITH sync_intakes AS MATERIALIZED ({SYNC_INTAKES}),
sync_matters AS MATERIALIZED ({SYNC_MATTERS}),
sync_month_end_deposits AS MATERIALIZED (
    WITH matters AS (FROM sync_matters) FROM ({SYNC_MONTH_END_DEPOSITS})
),
repair_crm_ids AS MATERIALIZED ({REPAIR_CRM_IDS}),
relinked AS MATERIALIZED (
    SELECT s.* REPLACE (r.crm_intake_id AS crm_intake_id)
    FROM submissions s JOIN repair_crm_ids r ON r.id = s.id
),
repair_addresses AS MATERIALIZED (WITH submissions AS (FROM relinked) FROM ({REPAIR_ADDRESSES}))
{" UNION ALL ".join(_AUDIT_QUERIES)}
"""
