"""DuckDB reference SQL for the output tables of the intake and matter syncs."""

from caseload.sources.crm_export import LOCAL_MATTER_COLUMNS
from caseload.sources.crm_export_sql import (
    INTAKE_RECORDS,
    MATTER_RECORDS,
    earliest_per_key,
    latest_per_key,
)
from caseload.sources.schemas import INTAKES, MATTERS
from caseload.sync.records import FIRST_ENTERED_INTAKE_COLUMNS

IS_ADVANCED = """coalesce(lower(consulta_qa_status) = 'approved'
    OR lower(client_status) IN ('remedy review', 'consulted', 'contract sent',
                                'contract scheduled', 'converted'), false)"""
IS_RECENT = """coalesce(created_date > TIMESTAMP '2024-07-27 12:06:40'
                        OR converted_date > TIMESTAMP '2024-07-27 12:06:40', false)"""

FLAT_INTAKES = f"""(
    SELECT * REPLACE (
        CASE WHEN qa_id <> '' THEN consulta_qa_email END AS consulta_qa_email,
        CASE WHEN qa_id <> '' THEN consulta_qa_name END AS consulta_qa_name,
        CASE WHEN matter_id <> '' THEN matter_total_contract_amount END
            AS matter_total_contract_amount)
    FROM {INTAKE_RECORDS}
)"""
FILTERED_INTAKES = f"""(
    FROM {FLAT_INTAKES}
    WHERE reason IS NULL AND coalesce(specialist_id, matter_id) IS NOT NULL
      AND {IS_ADVANCED} AND {IS_RECENT}
      AND NOT regexp_matches(lower(coalesce(client_name, '')), 'test|train')
)"""

FLAT_MATTERS = f"""(
    SELECT * REPLACE (CASE WHEN has_intake THEN intake_id END AS intake_id)
    FROM {MATTER_RECORDS} WHERE reason IS NULL
)"""
FILTERED_MATTERS = f"""(
    FROM {FLAT_MATTERS}
    WHERE open_date >= DATE '2024-07-27'
      AND NOT regexp_matches(lower(coalesce(client_full_name, '')), 'test|train')
      AND NOT starts_with(coalesce(created_by_id, ''), 'k5U000000IMPORT')
)"""

_INSERT_ONLY_COLUMNS = ", ".join(FIRST_ENTERED_INTAKE_COLUMNS)
_INTAKE_COLUMNS = ", ".join(
    f"{'entered' if name in FIRST_ENTERED_INTAKE_COLUMNS else 'newest'}.{name}"
    for name in INTAKES
)
_MATTER_COLUMNS = ", ".join(
    f"{'matters' if name in LOCAL_MATTER_COLUMNS else 'newest'}.{name}"
    for name in MATTERS
)

SYNC_INTAKES = f"""
WITH kept AS MATERIALIZED {FILTERED_INTAKES},
entered AS (
    SELECT id, {_INSERT_ONLY_COLUMNS} FROM intakes
    UNION ALL
    SELECT id, {_INSERT_ONLY_COLUMNS} FROM {earliest_per_key("kept")} WHERE id NOT IN (SELECT id FROM intakes)
)
FROM intakes WHERE id NOT IN (SELECT id FROM kept)
UNION ALL
SELECT {_INTAKE_COLUMNS} FROM {latest_per_key("kept")} newest JOIN entered USING (id)
"""

SYNC_MATTERS = f"""
WITH newest AS MATERIALIZED {latest_per_key(FILTERED_MATTERS)}
FROM matters WHERE id NOT IN (SELECT id FROM newest)
UNION ALL
SELECT {_MATTER_COLUMNS} FROM newest LEFT JOIN matters USING (id)
"""
