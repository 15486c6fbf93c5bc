"""DuckDB reference queries for the CRM export checks."""

from caseload.sources.crm_export_sql import (
    BRIDGE_RECORDS,
    INTAKE_RECORDS,
    MATTER_RECORDS,
    PAGES,
)
from caseload.sql_fragments import json_text, parse_int

QUARANTINE_CRM_RECORDS = f"""
SELECT * FROM (
    SELECT page_id, record_no, 'intake' AS crm_object, id AS record_id, reason, bad_field
    FROM {INTAKE_RECORDS}
    UNION ALL SELECT page_id, record_no, 'matter', id, reason, bad_field FROM {MATTER_RECORDS}
    UNION ALL SELECT page_id, record_no, 'bridge', id, reason, bad_field FROM {BRIDGE_RECORDS}
    UNION ALL
    SELECT page_id, 0, crm_object, NULL, 'unreadable_page', NULL
    FROM {PAGES} WHERE records IS NULL AND crm_object IN ('intake', 'matter', 'bridge')
) WHERE reason IS NOT NULL
"""

CRM_EXPORT_AUDIT = f"""
WITH counted AS (
    SELECT crm_object, fetched_at::DATE AS fetched_on, len(records) AS received,
           coalesce({parse_int(json_text("doc", "totalSize"))}, 0) AS stated,
           [nullif(json_extract_string(record, '$.id'), '') FOR record IN records] AS ids
    FROM {PAGES}
)
SELECT crm_object, fetched_on, count(*) AS pages, count(*) - count(received) AS unreadable_pages,
       coalesce(sum(stated) FILTER (received IS NOT NULL), 0)::BIGINT AS stated_records,
       coalesce(sum(received), 0)::BIGINT AS received_records,
       count(*) FILTER (stated <> received) AS miscounted_pages,
       list_unique(flatten(list(ids)))::BIGINT AS distinct_ids
FROM counted GROUP BY ALL
"""
