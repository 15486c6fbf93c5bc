"""DuckDB reference queries that compare the stored tables with the CRM export."""

from caseload.quality.drift import MONITORED_MATTER_FIELDS
from caseload.sources.crm_export_sql import INTAKE_RECORDS, latest_per_key
from caseload.sync.records_sql import FLAT_MATTERS, IS_ADVANCED, IS_RECENT

_DIFFERENCES = " UNION ALL ".join(
    f"""SELECT id AS matter_id, '{name}' AS field_name, m.{name}::VARCHAR AS stored_value,
               e.{name}::VARCHAR AS export_value
        FROM matters m JOIN exported e USING (id) WHERE m.{name} IS DISTINCT FROM e.{name}"""
    for name in MONITORED_MATTER_FIELDS
)

MATTER_DRIFT_REPORT = (
    f"WITH exported AS MATERIALIZED {latest_per_key(FLAT_MATTERS)} {_DIFFERENCES}"
)

STALE_SYNCED_INTAKES = f"""
WITH exported AS (
    SELECT id, client_status,
           CASE WHEN coalesce(specialist_id, matter_id) IS NULL THEN 'unassigned'
                WHEN NOT {IS_ADVANCED} THEN 'status'
                WHEN regexp_matches(lower(client_name), 'test|train') THEN 'test_name'
                WHEN NOT {IS_RECENT} THEN 'too_old' END AS finding
    FROM {latest_per_key(INTAKE_RECORDS)}
)
SELECT i.id AS intake_id, coalesce(finding, 'not_exported') AS reason,
       i.client_status AS stored_status, e.client_status AS export_status
FROM intakes i LEFT JOIN exported e ON e.id = i.id
WHERE e.id IS NULL OR finding IS NOT NULL
"""

INTAKE_STATUS_HISTORY = f"""
WITH starts AS (
    SELECT id, client_status, last_modified_date AS valid_from
    FROM {latest_per_key(INTAKE_RECORDS, "id, last_modified_date")}
    WHERE id <> '' AND last_modified_date IS NOT NULL
    WINDOW w AS (PARTITION BY id ORDER BY last_modified_date)
    QUALIFY row_number() OVER w = 1 OR client_status IS DISTINCT FROM lag(client_status) OVER w
)
SELECT id AS intake_id, (row_number() OVER w)::INT AS version_no, client_status, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY id ORDER BY valid_from)
"""
