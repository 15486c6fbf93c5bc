"""DuckDB reference queries for the sync input and dry-run extracts."""

from caseload.sources.crm_export import BRIDGE, MATTER
from caseload.sources.crm_export_sql import (
    BRIDGE_RECORDS,
    INTAKE_RECORDS,
    MATTER_RECORDS,
    PAGES,
)
from caseload.sync import deposits_sql, records_sql, repairs_sql

MATTER_INDEX = (
    "SELECT id, matter_number, open_date, status, contract_total FROM matters"
)

EXPORTED_BRIDGES = (
    f"SELECT page_id, record_no, {', '.join(BRIDGE.fields)} FROM {BRIDGE_RECORDS}"
)

EXPORTED_MATTERS = f"""
SELECT page_id, record_no, {", ".join(MATTER.fields)} FROM {records_sql.FLAT_MATTERS}
"""

EXPORTED_INTAKE_PARENTS = f"""
SELECT page_id, record_no, id, qa_id, matter_id, consulta_qa_email, consulta_qa_name,
       matter_total_contract_amount
FROM {records_sql.FLAT_INTAKES}
"""

REJECTED_MATTER_RECORDS = f"""
SELECT page_id, record_no, id AS record_id, reason, bad_field
FROM {MATTER_RECORDS} WHERE reason IS NOT NULL
UNION ALL
SELECT page_id, 0, NULL, 'unreadable_page', NULL
FROM {PAGES} WHERE crm_object = 'matter' AND records IS NULL
"""


def _with_merge_actions(merge_query: str, target: str, source: str) -> str:
    return f"""
    WITH merged AS MATERIALIZED ({merge_query})
    SELECT *, CASE WHEN id NOT IN (SELECT id FROM {target}) THEN 'inserted'
                   WHEN id NOT IN (SELECT id FROM {source}) THEN 'kept'
                   WHEN id IN (SELECT id FROM (FROM merged EXCEPT FROM {target})) THEN 'changed'
                   ELSE 'unchanged' END AS merge_action
    FROM merged"""


PREVIEW_MATTER_SYNC = _with_merge_actions(
    records_sql.SYNC_MATTERS, "matters", records_sql.FILTERED_MATTERS
)
PREVIEW_INTAKE_SYNC = _with_merge_actions(
    records_sql.SYNC_INTAKES, "intakes", records_sql.FILTERED_INTAKES
)
PREVIEW_FEE_PATCH = _with_merge_actions(
    f"""SELECT m.* REPLACE (p.id AS id, p.matter_fee_paid AS matter_fee_paid,
                            p.filing_fee_paid AS filing_fee_paid)
        FROM ({deposits_sql.PATCH_MATTER_FEE_TOTALS}) p LEFT JOIN matters m ON m.id = p.id""",
    "matters",
    f"(FROM ({deposits_sql.PATCH_MATTER_FEE_TOTALS}) WHERE outcome <> 'kept')",
)

PREVIEW_CRM_ID_REPAIR = f"""
SELECT *, if(outcome = 'failed', 'missing_intake', NULL) AS reason FROM {repairs_sql.BRIDGE_MATCHES}
"""


def _sync_outcomes_sql(crm_object: str, records: str, filtered_records: str) -> str:
    return f"""
    SELECT 'sync_{crm_object}s', coalesce(r.reason, if(k.id IS NULL, 'filtered_out', 'written'))
    FROM {records} r LEFT JOIN {filtered_records} k USING (page_id, record_no)
    UNION ALL
    SELECT 'sync_{crm_object}s', 'unreadable_page'
    FROM {PAGES} WHERE crm_object = '{crm_object}' AND records IS NULL"""


PREVIEW_SYNC_COUNTS = f"""
WITH outcomes(job, outcome) AS (
    {_sync_outcomes_sql("intake", INTAKE_RECORDS, records_sql.FILTERED_INTAKES)}
    UNION ALL {_sync_outcomes_sql("matter", MATTER_RECORDS, records_sql.FILTERED_MATTERS)}
    UNION ALL
    SELECT 'sync_month_end_deposits', outcome FROM ({deposits_sql.SYNC_MONTH_END_DEPOSITS})
    UNION ALL SELECT 'repair_crm_ids', outcome FROM ({repairs_sql.REPAIR_CRM_IDS})
    UNION ALL SELECT 'repair_addresses', outcome FROM ({repairs_sql.REPAIR_ADDRESSES})
)
SELECT job, outcome, count(*) AS row_count FROM outcomes WHERE outcome <> 'skipped' GROUP BY ALL
"""

PUBLISH_PAYMENT_SNAPSHOT = "SELECT DISTINCT * FROM crm_payments"
