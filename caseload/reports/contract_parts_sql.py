"""DuckDB reference queries for the components of the contract list."""

from caseload import sql_fragments as sql

# Sales contracts (d) joined to their case type (t), legacy case (c), person (p) and submission (s).
DECISION_JOINS = f"""
{sql.CONTRACT_ENTRIES} d
LEFT JOIN (FROM lookups WHERE kind = 'case_type') t ON t.code = entry.case_type_id
LEFT JOIN {sql.EARLIEST_CASES} c ON trim(c.case_number_identifier, '-') = entry.case_number
LEFT JOIN people p ON p.id = {sql.client_id("c.client")}
LEFT JOIN submissions s ON s.id = d.submission_id
"""

DECISION_TERMS = f"""
c.id AS case_id, coalesce(d.signing_date, c.created_at::DATE) AS signing_date, t.department,
if(d.case_type_id IS NULL, d.case_type, t.case_type) AS case_type, t.case_sub_type,
{sql.share("contract_price")} AS contract_total,
{sql.share("down_payment_amount")} AS opening_deposit,
{sql.share("down_payment_received")} AS initial_payment,
entry.legacy_id IS NOT NULL AS legacy_case, c.id IS NOT NULL AS is_signed,
c.case_status IS NOT DISTINCT FROM 'OPEN' AS is_converted
"""

BEST_CONTACTS = """
coalesce(p.full_name, s.first_name || ' ' || s.last_name) AS full_name,
coalesce(p.email_or_alt_email, s.email) AS email, coalesce(p.phone, s.phone_number) AS phone,
coalesce(p.id, s.person_id) AS client_id,
coalesce(p.country_mailing, s.residence_country) AS residence_country,
if(p.id IS NULL, s.portal_link, 'https://portal.example/person/' || p.id) AS portal_link
"""

DECISION_ROLES = f"""
{sql.label("strategist", "consulted_by_id")} AS specialist,
{sql.label("strategist", "contract_coordinator_author")} AS contract_author,
{sql.label("strategist", "contract_coordinator_calls_assigned")} AS contract_calls
"""

CONTRACTS_FROM_DECISIONS = f"""
SELECT DISTINCT d.id AS decision_id, entry.case_number, {DECISION_TERMS} FROM {DECISION_JOINS}
"""

DECISION_CONTRACT_CONTACTS = f"""
SELECT DISTINCT d.id AS decision_id, entry.case_number, {BEST_CONTACTS}, {DECISION_ROLES}
FROM {DECISION_JOINS}
"""

# Client list rows (l) joined to their legacy cases (c).
CLIENT_LIST_JOINS = """
legacy_contracts l
LEFT JOIN legacy_cases c ON trim(c.case_number_identifier, '-') = l.unique_case_identifier
"""

CLIENT_LIST_MONEY = f"""
{sql.parse_amount("l.contract_total")} AS contract_total,
{sql.parse_amount("coalesce(deposit_amount, initial_deposit)")} AS opening_deposit,
{sql.parse_amount("initial_deposit")} AS initial_payment
"""

CLIENT_LIST_TERMS = f"""
unique_case_identifier AS case_number, c.id AS case_id, c.case_status,
coalesce(l.signing_date, c.created_at::DATE) AS signing_date, {CLIENT_LIST_MONEY},
(SELECT min(paid_on) FROM billing b WHERE b.case_id = c.id) AS first_paid_on,
if(consult_attorney = 'FA', 'Family', 'Removal') AS department,
l.signing_date IS NOT NULL AS is_signed, c.case_status IS NOT DISTINCT FROM 'OPEN' AS is_converted
"""

CONTRACTS_FROM_CLIENT_LIST = (
    f"SELECT DISTINCT {CLIENT_LIST_TERMS} FROM {CLIENT_LIST_JOINS}"
)

CONTRACTS_FROM_MATTERS = f"""
SELECT id AS matter_id, {sql.parse_int("client_legacy_id")} AS client_id,
       client_legacy_id IS NOT NULL AS legacy_case, {sql.age("client_dob")} AS age,
       if(signed_on < DATE '2024-09-01' AND open_date < DATE '2024-09-01', signed_on, open_date)
           AS signing_date,
       {sql.case_number("display_name")} AS case_number,
       coalesce(m.department, implied) AS department,
       if(m.department <> '', m.department, implied) AS review_department,
       {sql.sub_type("case_sub_type")} AS sub_type, upper(status) AS case_status
FROM (
    SELECT *, {sql.local_day("intake_signed_date")} AS signed_on,
           CASE WHEN case_type = 'VAWA' THEN 'Family'
                WHEN regexp_matches(case_sub_type, '^(T-visa$|U-visa)') THEN 'Removal'
           END AS implied
    FROM matters
) m
"""

MATTER_LEAD_LINK = f"""
WITH with_form AS (
    SELECT id, consulta_scheduled_date,
           (SELECT count(*) FROM submissions WHERE phone_number = client_phone_number)
               AS candidates,
           (SELECT min(id) FROM submissions WHERE phone_number = client_phone_number) AS form_id,
           (SELECT min(id) FROM intakes WHERE matter_id = matters.id) AS intake_id
    FROM matters
),
linked AS (
    SELECT *, (SELECT min(id) FROM {sql.QUALIFIED_SCREENINGS} WHERE submission_id = form_id) AS screening_id,
              (SELECT min(id) FROM decisions WHERE submission_id = form_id) AS decision_id
    FROM with_form
)
SELECT m.id AS matter_id, candidates, form_id AS submission_id, screening_id,
       r.time_stamp AS intake_disposition_date, r.call_type, decision_id,
       coalesce(d.consulta_date, m.consulta_scheduled_date::DATE) AS consulta_date,
       coalesce(s.initial_submission_date, s.form_filled_date) AS intake_filled_date,
       intake_id, i.marketing_source AS referral_source
FROM linked m
LEFT JOIN submissions s ON s.id = form_id
LEFT JOIN {sql.QUALIFIED_SCREENINGS} r ON r.id = screening_id
LEFT JOIN decisions d ON d.id = decision_id
LEFT JOIN intakes i ON i.id = intake_id
"""

MATTER_STAFF_ROLES = f"""
WITH named AS (
    SELECT m.*, d.consulted_by_id, {sql.label("strategist", "d.consulted_by_id")} AS fallback,
           {sql.staff_name("crm_user_id", "strategy_specialist")} AS own
    FROM matters m
    JOIN ({MATTER_LEAD_LINK}) link ON link.matter_id = m.id
    LEFT JOIN decisions d ON d.id = link.decision_id
)
SELECT id AS matter_id, {sql.staff_name("crm_user_id", "created_by_id")} AS contract_author,
       {sql.staff_name("crm_user_id", "contract_coordinator")} AS contract_calls,
       if(strategy_specialist IS NULL, fallback, own) AS specialist,
       coalesce(own, fallback) AS review_specialist,
       (SELECT min(work_email) FROM lookups
        WHERE kind = 'staff' AND (crm_user_id = strategy_specialist OR staff_id = consulted_by_id))
           AS specialist_email
FROM named
"""

CASE_CLIENT_PROFILES = f"""
SELECT c.id AS case_id, p.id AS person_id, full_name, {sql.parse_date("date_of_birth")} AS birth_date,
       {sql.age("birth_date")} AS age,
       format('{{}}, {{}}, {{}}, {{}}', address_line_mailing, city_mailing, state_mailing,
              zip_mailing) AS address,
       'https://portal.example/person/' || p.id AS portal_link,
       list_min(contract_numbers) AS contract_number
FROM legacy_cases c LEFT JOIN people p ON p.id = {sql.client_id("c.client")}
"""

CASE_FIRST_SUBMISSION = f"""
WITH clients AS (
    SELECT c.id AS case_id, c.created_at, p.id AS person_id,
           (SELECT min(id) FROM submissions s WHERE s.person_id = p.id) AS first_id,
           (SELECT min(form_filled_date) FROM submissions s WHERE s.person_id = p.id)
               AS earliest_form_date
    FROM legacy_cases c LEFT JOIN people p ON p.id = {sql.client_id("c.client")}
)
SELECT case_id, c.person_id, s.id AS submission_id,
       coalesce(initial_submission_date, form_filled_date) AS intake_filled_date, earliest_form_date
FROM clients c LEFT JOIN submissions s ON s.id = first_id AND form_filled_date <= created_at
"""

CASE_CURRENT_STATUS = """
WITH newest AS (
    FROM (SELECT id, unnest(timeline, recursive := true) FROM legacy_cases)
    QUALIFY row_number() OVER (PARTITION BY id
                               ORDER BY instant DESC NULLS FIRST, activity NULLS LAST) = 1
)
SELECT id AS case_id, coalesce(activity, case_status) AS case_status, instant AS status_at,
       activity IS NOT NULL AS from_timeline
FROM legacy_cases LEFT JOIN (FROM newest WHERE activity IS NOT NULL) USING (id)
"""
