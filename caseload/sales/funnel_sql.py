"""DuckDB reference SQL for the lead funnel and stage wait times."""

from caseload import sql_fragments as sql
from caseload.reports.consultations_sql import LEAD_LATEST_STEPS

LEAD_FUNNEL_BY_SOURCE = f"""
WITH progress AS (
    SELECT {sql.month("form_filled_date")} AS month, {sql.source("marketing_source")} AS source,
           id IN (SELECT submission_id FROM lead_reviews WHERE stage = 'screening') AS called,
           id IN (SELECT submission_id FROM {sql.QUALIFIED_SCREENINGS}) AS passed,
           id IN (SELECT submission_id FROM decisions)
               OR crm_intake_id[:15] IN (SELECT id[:15] FROM intakes) AS met,
           id IN (SELECT submission_id FROM decisions WHERE {sql.IS_CONTRACT})
               OR crm_intake_id[:15] IN (SELECT id[:15] FROM intakes WHERE matter_id IS NOT NULL)
               AS won
    FROM submissions WHERE form_filled_date IS NOT NULL
)
SELECT month, source, count(*) AS leads, count(*) FILTER (called) AS screened,
       count(*) FILTER (passed) AS qualified, count(*) FILTER (met) AS consulted,
       count(*) FILTER (won) AS converted, converted / leads AS conversion_rate
FROM progress GROUP BY 1, 2
"""

LEAD_STAGE_WAITS = f"""
WITH times AS (
    SELECT steps.*, coalesce(initial_submission_date, form_filled_date) AS form_at
    FROM ({LEAD_LATEST_STEPS}) steps JOIN submissions ON id = submission_id
),
legs(form_at, leg, began, ended) AS (
    SELECT form_at, 'form_to_screening', form_at, screening_at FROM times
    UNION ALL SELECT form_at, 'screening_to_editor', screening_at, editor_review_at FROM times
    UNION ALL SELECT form_at, 'editor_to_decision', editor_review_at, decision_at FROM times
    UNION ALL SELECT form_at, 'form_to_decision', form_at, decision_at FROM times
),
sorted AS (
    SELECT {sql.month("form_at")} AS month, leg, count(*) AS leads,
           list_sort(list((epoch_us(ended) - epoch_us(began)) // 1000000)) AS waits
    FROM legs WHERE form_at IS NOT NULL AND began <= ended GROUP BY 1, 2
)
SELECT month, leg, leads, waits[ceil(leads * 0.5)::BIGINT] AS median_seconds,
       waits[ceil(leads * 0.9)::BIGINT] AS p90_seconds, waits[-1] AS max_seconds
FROM sorted
"""
