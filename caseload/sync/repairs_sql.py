"""DuckDB reference SQL for the results of the repair jobs."""

from caseload.sources.crm_export_sql import (
    BRIDGE_RECORDS,
    INTAKE_RECORDS,
    earliest_per_key,
    latest_per_key,
)

HAS_CORRUPT_ADDRESS = """(street_address = city AND crm_intake_id IS NOT NULL
                 AND form_filled_date >= TIMESTAMP '2024-10-01 05:56:58.541')"""
IN_ID_REPAIR_PERIOD = """form_filled_date BETWEEN TIMESTAMP '2025-01-01 05:56:58.541'
                                              AND TIMESTAMP '2025-01-31 05:56:58.541'"""

REPAIR_ADDRESSES = f"""
WITH identified AS (FROM {INTAKE_RECORDS} WHERE id <> ''),
repaired AS MATERIALIZED (
    SELECT s.id, billing_street AS street_address, '' AS street_address_2, billing_city AS city,
           billing_state AS state, billing_postal_code AS zip_code, 'updated' AS outcome
    FROM (FROM submissions WHERE {HAS_CORRUPT_ADDRESS}) s
    JOIN {latest_per_key("identified", "id[:15]")} r ON r.id[:15] = s.crm_intake_id[:15]
)
FROM repaired
UNION ALL
SELECT id, street_address, street_address_2, city, state, zip_code,
       if({HAS_CORRUPT_ADDRESS}, 'unmatched', 'skipped')
FROM submissions WHERE id NOT IN (SELECT id FROM repaired)
"""

BRIDGE_MATCHES = f"""(
    WITH usable AS (
        FROM {BRIDGE_RECORDS}
        WHERE intake_id IS NOT NULL AND created_date >= TIMESTAMP '2024-07-28 15:41:26.952'
    )
    SELECT s.id, b.intake_id AS crm_intake_id, b.account_id AS crm_account_id,
           CASE has_intake WHEN true THEN 'updated' WHEN false THEN 'failed'
                           ELSE 'unmatched' END AS outcome
    FROM submissions s
    LEFT JOIN {earliest_per_key("usable", "submission_id")} b ON b.submission_id = s.id::VARCHAR
    WHERE {IN_ID_REPAIR_PERIOD}
)"""

REPAIR_CRM_IDS = f"""
SELECT id,
       if(b.outcome = 'updated', b.crm_intake_id, s.crm_intake_id) AS crm_intake_id,
       if(b.outcome = 'updated', b.crm_account_id, s.crm_account_id) AS crm_account_id,
       coalesce(b.outcome, 'skipped') AS outcome
FROM submissions s LEFT JOIN {BRIDGE_MATCHES} b USING (id)
"""
