"""DuckDB reference queries for the lead streams' tables after all input has been processed."""

from caseload.sql_fragments import FINAL_DECISIONS, IS_CONTRACT, label, phone

STREAM_LATEST_DECISION = f"""
SELECT submission_id, id AS decision_id, status_id, {label("status", "d.status_id")} AS status,
       contract_price,
       (SELECT count(*) FROM decisions WHERE submission_id = d.submission_id) AS decision_count,
       EXISTS (FROM decisions WHERE submission_id = d.submission_id AND {IS_CONTRACT})
           AS ever_contracted
FROM {FINAL_DECISIONS} d WHERE submission_id IS NOT NULL
"""

STREAM_SCREENING_DEADLINE = """
SELECT s.id AS submission_id, form_filled_date, count(r.id) AS timely_calls,
       min(time_stamp) AS first_call_at, count(r.id) = 0 AS missed
FROM submissions s
LEFT JOIN (FROM lead_reviews WHERE stage = 'screening') r
       ON r.submission_id = s.id
      AND time_stamp BETWEEN form_filled_date AND form_filled_date + INTERVAL 24 HOUR
WHERE form_filled_date IS NOT NULL
GROUP BY 1, 2
"""

STREAM_SUBMISSION_BURSTS = f"""
WITH forms AS (
    SELECT id, form_filled_date AS filled, {phone("phone_number")} AS phone FROM submissions
),
gaps AS (
    SELECT *, filled > lag(filled) OVER (PARTITION BY phone ORDER BY filled) + INTERVAL 30 MINUTE
              AS after_gap
    FROM forms WHERE phone <> '0000000000' AND filled IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY phone ORDER BY filled) AS burst
    FROM gaps
)
SELECT phone, min(filled) AS first_at, max(filled) AS last_at, count(*) AS forms,
       min(id) AS first_submission_id
FROM numbered GROUP BY phone, burst HAVING count(*) > 1
"""
