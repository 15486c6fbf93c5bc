"""DuckDB reference queries for the consultation report and its components."""

from caseload import sql_fragments as sql
from caseload.reports.case_deposits_sql import PAID_ON_CASE
from caseload.reports.consultations import CONSULTATIONS_LAYOUT

# Final decisions in the legacy period (d), joined to legacy cases (c) and the status lookup (o).
_LEGACY_JOINS = f"""
(FROM {sql.CASE_ENTRIES} WHERE id IN (SELECT id FROM {sql.FINAL_DECISIONS}) AND {sql.IN_LEGACY_PERIOD}) d
LEFT JOIN legacy_cases c ON trim(c.case_number_identifier, '-') = entry.case_number
LEFT JOIN (FROM lookups WHERE kind = 'status') o ON o.code = d.status_id
"""

_LEGACY_TERMS = f"""
d.id AS decision_id, d.submission_id, entry.case_number, c.created_at::DATE AS case_created_on,
o.code AS status_id, if(o.code = 6 AND c.id IS NOT NULL, 'Converted to contract', o.name) AS status,
if(coalesce(entry.case_number_client_count, 1) = 1, d.contract_price, 0) AS contract_price,
if(coalesce(entry.case_number_client_count, 1) = 1, d.down_payment_amount, 0)
    AS down_payment_amount,
least(coalesce(d.down_payment_amount, 0), {PAID_ON_CASE}) AS down_payment_received,
{sql.label("strategist", "d.consulted_by_id")} AS strategist_name,
{sql.label("not_converted_reason", "d.not_converted_reason")} AS not_converted_reason,
{sql.label("dnq_reason", "d.reason_for_dnq_id")} AS reason_for_dnq
"""

CONSULTATIONS_LEGACY = f"SELECT DISTINCT {_LEGACY_TERMS} FROM {_LEGACY_JOINS}"

_CONSULTED_AT = """if(i.matter_id IS NULL, coalesce(i.consulta_scheduled_date, i.created_date),
                      i.converted_date)"""

CONSULTATIONS_CRM = f"""
SELECT i.id AS intake_id,
       TRY_CAST(array_to_string(regexp_extract_all(i.name, '[0-9]'), '') AS BIGINT)
           AS intake_number,
       {sql.local_day(_CONSULTED_AT)} AS consulta_date,
       {sql.local_day("contract_signing_date")} AS signing_date,
       if(signing_date < DATE '2024-09-01' AND open_date < DATE '2024-09-01', signing_date,
          {sql.local_day("converted_date")}) AS case_created_on,
       if(m.id IS NOT NULL, 1, if(dnq, 3,
          MAP {{'Informative Consultation': 2, 'Missed Consultation': 4,
                'Not converted': 7}}[strategy_analyst_status])) AS status_id,
       if(m.id IS NOT NULL, 'Converted to contract',
          if(dnq, 'Does not qualify', strategy_analyst_status)) AS status,
       matter_total_contract_amount AS contract_price, iolta_deposits_total AS down_payment_total,
       coalesce(down_payment_paid, 0) AS earliest_down_payment
FROM intakes i LEFT JOIN matters m ON m.id = i.matter_id
"""

INTAKE_SUBMISSION_MATCH = """
WITH earliest AS (
    FROM submissions
    QUALIFY row_number() OVER (PARTITION BY crm_intake_id ORDER BY form_filled_date, id) = 1
)
SELECT i.id AS intake_id, s.id AS short_match_id, l.id AS long_match_id,
       if(s.id IS NOT NULL AND l.id IS NULL, 999999, coalesce(s.id, l.id)) AS submission_id,
       s.marketing_source
FROM intakes i
LEFT JOIN earliest s ON s.crm_intake_id = left(i.id, -3)
LEFT JOIN earliest l ON l.crm_intake_id = i.id
"""

LEAD_LATEST_STEPS = f"""
WITH latest AS (
    FROM lead_reviews QUALIFY id = max(id) OVER (PARTITION BY submission_id, stage)
)
SELECT s.id AS submission_id, r.id AS screening_id, r.time_stamp AS screening_at,
       e.id AS editor_review_id, e.time_stamp AS editor_review_at, d.id AS decision_id,
       {sql.to_utc("d.decided_at")} AS decision_at, d.status_id,
       greatest(
           (SELECT max(time_stamp) FROM lead_reviews a
            WHERE a.submission_id = s.id AND a.stage IN ('screening', 'editor')),
           (SELECT max({sql.to_utc("a.decided_at")}) FROM decisions a WHERE a.submission_id = s.id)
       ) AS last_activity_at
FROM submissions s
LEFT JOIN (FROM latest WHERE stage = 'screening') r ON r.submission_id = s.id
LEFT JOIN (FROM latest WHERE stage = 'editor') e ON e.submission_id = s.id
LEFT JOIN {sql.FINAL_DECISIONS} d ON d.submission_id = s.id
"""

_COLUMNS = ", ".join(CONSULTATIONS_LAYOUT)
_OUTCOME = """
part.status_id AS consulta_status_id, part.status AS consulta_status, part.contract_price,
part.case_created_on AS case_created_at, g.staff_id AS strategist_id,
g.team_name AS consultation_strategist_team,
g.office_location_name AS consultation_strategist_office_location,
steps.screening_at AS cd_timestamp, steps.editor_review_at AS er_timestamp
"""

REPORT_CONSULTATIONS = f"""
WITH steps AS ({LEAD_LATEST_STEPS}),
staff AS (FROM lookups WHERE kind = 'staff'),
strategists AS (FROM lookups WHERE kind = 'strategist'),
legacy AS (
    SELECT {_OUTCOME}, d.id::VARCHAR AS id, d.submission_id AS intake_id,
           d.consulta_date AS consulta_scheduled_date, d.signing_date,
           s.first_name || ' ' || s.last_name AS client_name, s.phone_number, s.marketing_source,
           s.id AS submission_id,
           coalesce(s.initial_submission_date, s.form_filled_date) AS initial_submission_date,
           part.strategist_name AS consultation_strategist_name,
           staff.work_email AS consultation_strategist_email, part.case_number,
           part.down_payment_amount, part.down_payment_amount AS earliest_down_payment,
           part.down_payment_received, part.down_payment_received AS down_payment_total,
           part.not_converted_reason, part.reason_for_dnq, t.department, t.sub_directory,
           t.case_sub_type, if(d.case_type_id IS NULL, d.case_type, t.case_type) AS case_type,
           false AS refund_request, NULL::VARCHAR AS contract_status,
           {sql.to_utc("d.decided_at")} AS sd_timestamp
    FROM (SELECT {_LEGACY_TERMS}, entry.case_type_id FROM {_LEGACY_JOINS}) part
    JOIN decisions d ON d.id = part.decision_id
    LEFT JOIN (FROM lookups WHERE kind = 'case_type') t ON t.code = part.case_type_id
    LEFT JOIN submissions s ON s.id = d.submission_id
    LEFT JOIN steps ON steps.submission_id = s.id
    LEFT JOIN staff ON staff.staff_id = d.consulted_by_id
    LEFT JOIN strategists g ON g.staff_id = d.consulted_by_id
),
crm AS (
    SELECT {_OUTCOME}, i.id, part.intake_number AS intake_id,
           part.consulta_date AS consulta_scheduled_date, part.signing_date,
           part.down_payment_total,
           part.earliest_down_payment, i.client_name, i.client_phone AS phone_number,
           i.strategy_specialist_name AS consultation_strategist_name,
           i.strategy_specialist_email AS consultation_strategist_email,
           i.down_payment_total AS down_payment_amount,
           i.down_payment_paid AS down_payment_received,
           i.refund_request, i.contract_status, i.not_converted_reason, i.reason_for_dnq,
           i.last_modified_date AS initial_submission_date, m.department, m.sub_directory,
           m.case_sub_type, {sql.sub_type("m.case_sub_type")} AS case_type,
           {sql.case_number("m.display_name")} AS case_number, form.marketing_source,
           form.submission_id, steps.decision_at AS sd_timestamp
    FROM intakes i
    JOIN ({CONSULTATIONS_CRM}) part ON part.intake_id = i.id
    JOIN ({INTAKE_SUBMISSION_MATCH}) form ON form.intake_id = i.id
    LEFT JOIN matters m ON m.id = i.matter_id
    LEFT JOIN steps ON steps.submission_id = form.short_match_id
    LEFT JOIN staff ON staff.work_email = i.strategy_specialist_email
    LEFT JOIN strategists g ON g.staff_id = staff.staff_id
)
SELECT {_COLUMNS} FROM legacy UNION SELECT {_COLUMNS} FROM crm
"""
