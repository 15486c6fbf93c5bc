"""DuckDB reference SQL for the scorecards."""

from caseload import sql_fragments as sql
from caseload.reports.consultations_sql import CONSULTATIONS_CRM

STRATEGIST_SCORECARD = f"""
WITH held(email, held_on, price, won) AS (
    SELECT work_email, consulta_date, contract_price, status_id = 1
    FROM {sql.FINAL_DECISIONS} JOIN lookups ON kind = 'staff' AND staff_id = consulted_by_id
    WHERE submission_id IS NOT NULL AND {sql.IN_LEGACY_PERIOD}
    UNION ALL
    SELECT strategy_specialist_email, consulta_date, matter_total_contract_amount,
           matter_id IN (SELECT id FROM matters)
    FROM intakes JOIN ({CONSULTATIONS_CRM}) ON intake_id = id
),
scores AS (
    SELECT {sql.month("held_on")} AS month, lower(email) AS specialist_email,
           count(*) AS consultations, count(*) FILTER (won) AS conversions,
           conversions / consultations AS conversion_rate,
           {sql.total("if(won, price, NULL)")} AS converted_value
    FROM held WHERE email IS NOT NULL AND held_on IS NOT NULL GROUP BY 1, 2
)
SELECT *, (SELECT 1 + count(*) FROM scores
           WHERE month = own.month AND converted_value > own.converted_value)::INT AS value_rank
FROM scores own
"""

SCREENER_SCORECARD = f"""
WITH calls AS (
    SELECT screener_owner, {sql.month("time_stamp")} AS month,
           {sql.staff_name("work_email", "screener_owner")} AS screener_name,
           if(intake_result_id = 1, submission_id, NULL) AS lead,
           submission_id IN (SELECT submission_id FROM {sql.FINAL_DECISIONS}
                             WHERE {sql.IS_CONTRACT}) AS won
    FROM lead_reviews
    WHERE stage = 'screening' AND screener_owner IS NOT NULL AND time_stamp IS NOT NULL
)
SELECT screener_owner, month, screener_name, count(*) AS calls,
       count(DISTINCT lead) AS qualified_leads, count(DISTINCT lead) FILTER (won) AS contracts
FROM calls GROUP BY ALL
"""

TOP_LOST_REASONS = f"""
WITH decided AS (FROM {sql.FINAL_DECISIONS} WHERE submission_id IS NOT NULL),
unsigned AS (FROM intakes WHERE matter_id IS NULL),
losses(origin, lost_on, outcome, why) AS (
    SELECT 'legacy', consulta_date, 'dnq', {sql.label("dnq_reason", "reason_for_dnq_id")}
    FROM decided WHERE status_id = 3
    UNION ALL
    SELECT 'legacy', consulta_date, 'not_converted',
           {sql.label("not_converted_reason", "not_converted_reason")}
    FROM decided WHERE status_id = 7
    UNION ALL
    SELECT 'crm', created_date, 'dnq', reason_for_dnq FROM unsigned WHERE dnq
    UNION ALL
    SELECT 'crm', created_date, 'not_converted', not_converted_reason
    FROM unsigned WHERE dnq IS NOT TRUE AND strategy_analyst_status = 'Not converted'
),
counted AS (
    SELECT origin, date_trunc('quarter', lost_on)::DATE AS quarter, outcome,
           coalesce(why, 'unknown') AS reason, count(*) AS lost
    FROM losses WHERE lost_on IS NOT NULL GROUP BY ALL
)
SELECT origin, quarter, outcome, (row_number() OVER (w ORDER BY lost DESC, reason))::INT AS place,
       reason, lost, lost / sum(lost) OVER w AS share
FROM counted WINDOW w AS (PARTITION BY origin, quarter, outcome) QUALIFY place <= 3
"""
