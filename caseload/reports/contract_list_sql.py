"""DuckDB reference queries for the contract list, composed from its component queries."""

from caseload import sql_fragments as sql
from caseload.reports import contract_parts_sql as parts


def _report_rows(subquery: str) -> str:
    return f"""
    SELECT full_name, email AS email_or_alt_email, phone AS phone_number, client_id AS client_id_cl,
           birth_date, age AS cl_age, country_birth AS country_origin, residence_country,
           address AS cl_address, portal_link, consulta_date AS sd_consulta_date, signing_date,
           r.case_type AS sd_case_type, contract_total AS sd_contract_total_price,
           opening_deposit AS sd_opening_deposit, initial_payment AS sd_initial_payment,
           first_paid_on::TIMESTAMP AS sd_initial_payment_received_date,
           specialist AS sd_strategy_specialist, contract_author AS cc_contract_author,
           contract_calls AS cc_contract_calls, case_number, department, case_sub_type AS case_type,
           legacy_case, is_signed, opened::TIMESTAMP AS cl_opening_case_date, primary_portal_url,
           case_id AS cl_case_id, decision_id AS disposition_id, case_type_id, submission_id,
           case_status, is_converted, sub_directory, referral_source, matter_id AS crm_account_id,
           intake_filled_date, intake_disposition_date
    FROM ({subquery}) r"""


_DECISIONS = f"""
SELECT d.id AS decision_id, entry.case_number, entry.case_type_id, {parts.DECISION_TERMS},
       {parts.BEST_CONTACTS}, {parts.DECISION_ROLES}, profile.birth_date, profile.age,
       profile.address, p.country_birth, d.consulta_date, d.deposit_received_date AS first_paid_on,
       c.created_at AS opened, d.primary_portal_url, d.submission_id, status.case_status,
       t.sub_directory, s.marketing_source AS referral_source, NULL::VARCHAR AS matter_id,
       coalesce(s.initial_submission_date, s.form_filled_date) AS intake_filled_date,
       q.time_stamp AS intake_disposition_date
FROM {parts.DECISION_JOINS}
LEFT JOIN ({parts.CASE_CLIENT_PROFILES}) profile ON profile.case_id = c.id
LEFT JOIN ({parts.CASE_CURRENT_STATUS}) status ON status.case_id = c.id
LEFT JOIN {sql.QUALIFIED_SCREENINGS} q ON q.submission_id = s.id
"""

_CLIENT_LIST = f"""
SELECT {parts.CLIENT_LIST_TERMS}, profile.* EXCLUDE (case_id), p.id AS client_id,
       p.email_or_alt_email AS email, p.phone, p.country_birth,
       p.country_mailing AS residence_country, q.appointment_date::DATE AS consulta_date,
       l.case_type, l.case_name AS case_sub_type, l.consultant_name AS specialist,
       l.contract_coordinator AS contract_author, l.contract_coordinator_calls AS contract_calls,
       l.sub_directory, l.referral_source, c.created_at AS opened, false AS legacy_case,
       '' AS primary_portal_url, 0 AS decision_id, 0 AS case_type_id, NULL::VARCHAR AS matter_id,
       form.submission_id, form.intake_filled_date, q.time_stamp AS intake_disposition_date
FROM {parts.CLIENT_LIST_JOINS}
LEFT JOIN ({parts.CASE_CLIENT_PROFILES}) profile ON profile.case_id = c.id
LEFT JOIN ({parts.CASE_FIRST_SUBMISSION}) form ON form.case_id = c.id
LEFT JOIN people p ON p.id = profile.person_id
LEFT JOIN {sql.QUALIFIED_SCREENINGS} q ON q.submission_id = form.submission_id
"""

LEGACY_ROWS = f"{_report_rows(_DECISIONS)} UNION {_report_rows(_CLIENT_LIST)}"


def matter_rows(prefix: str = "") -> str:
    """Build the matter query. The ``review_`` column prefix selects the business review variant."""
    return _report_rows(f"""
    SELECT link.*, facts.client_id, facts.legacy_case, facts.age, facts.signing_date,
           facts.case_number, facts.case_status, facts.sub_type AS case_sub_type,
           facts.{prefix}department AS department, roles.{prefix}specialist AS specialist,
           roles.contract_author, roles.contract_calls, client_full_name AS full_name,
           client_email AS email, client_phone_number AS phone, client_dob AS birth_date,
           client_birth_country AS country_birth, client_residence_country AS residence_country,
           client_address AS address, m.case_type, m.contract_total, m.sub_directory,
           initial_deposit_total AS opening_deposit, initial_deposit_paid AS initial_payment,
           open_date AS opened, d.deposit_received_date AS first_paid_on, d.case_type_id,
           s.portal_link AS primary_portal_url, NULL::VARCHAR AS portal_link,
           NULL::BIGINT AS case_id, true AS is_signed, true AS is_converted
    FROM matters m
    JOIN ({parts.CONTRACTS_FROM_MATTERS}) facts ON facts.matter_id = m.id
    JOIN ({parts.MATTER_LEAD_LINK}) link ON link.matter_id = m.id
    JOIN ({parts.MATTER_STAFF_ROLES}) roles ON roles.matter_id = m.id
    LEFT JOIN decisions d ON d.id = link.decision_id
    LEFT JOIN submissions s ON s.id = link.submission_id""")


REPORT_CONTRACT_LIST = f"{LEGACY_ROWS} UNION {matter_rows()}"

ROWS_BY_GENERATION = f"""
SELECT *, 'decision' AS generation FROM ({_report_rows(_DECISIONS)})
UNION SELECT *, 'client_list' FROM ({_report_rows(_CLIENT_LIST)})
UNION SELECT *, 'matter' FROM ({matter_rows()})"""
