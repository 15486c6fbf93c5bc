"""DuckDB reference queries for the business rule extracts."""

from caseload import sql_fragments as sql
from caseload.reports import contract_parts_sql as parts
from caseload.reports.consultations_sql import (
    CONSULTATIONS_CRM,
    INTAKE_SUBMISSION_MATCH,
)
from caseload.reports.contract_list_sql import matter_rows

MATTER_CONTRACT_ROWS = matter_rows()

BEST_LEAD_CONTACTS = f"""
SELECT s.id AS submission_id, {parts.BEST_CONTACTS}
FROM submissions s LEFT JOIN people p ON p.id = s.person_id
"""

CONTRACT_CASE_TYPES = f"""
SELECT d.id AS decision_id, entry.case_number, d.case_type_id AS own_case_type_id,
       d.case_type AS own_case_type,
       if(d.case_type_id IS NULL, d.case_type, t.case_type) AS case_type
FROM {sql.CASE_ENTRIES} d
LEFT JOIN (FROM lookups WHERE kind = 'case_type') t ON t.code = entry.case_type_id
"""

CONTRACT_FLAGS = f"""
SELECT decision_id, case_number, legacy_id, legacy_case, is_signed, is_converted
FROM (SELECT d.id AS decision_id, entry.case_number, entry.legacy_id, {parts.DECISION_TERMS}
      FROM {parts.DECISION_JOINS})
"""

CLIENT_LIST_ATTORNEYS = """
SELECT unique_case_identifier AS case_number,
       if(consult_attorney = 'FA', 'Family', 'Removal') AS department,
       department || ' Attorney' AS assigned_attorney
FROM legacy_contracts
"""

INTAKE_OUTCOMES = f"""
SELECT intake_id, matter_id, dnq, strategy_analyst_status, status_id, status
FROM intakes JOIN ({CONSULTATIONS_CRM}) ON intake_id = id
"""

DECISION_STATUSES = f"""
SELECT d.id AS decision_id, entry.case_number, c.id AS case_id, o.code AS status_id,
       if(o.code = 6 AND c.id IS NOT NULL, 'Converted to contract', o.name) AS status
FROM {sql.CASE_ENTRIES} d
LEFT JOIN {sql.EARLIEST_CASES} c ON trim(c.case_number_identifier, '-') = entry.case_number
LEFT JOIN (FROM lookups WHERE kind = 'status') o ON o.code = d.status_id
"""

MATTER_DEPARTMENTS = f"""
SELECT matter_id, case_type, case_sub_type, facts.department, review_department
FROM matters JOIN ({parts.CONTRACTS_FROM_MATTERS}) facts ON matter_id = id
"""

BUNDLE_SHARES = f"""
SELECT id AS decision_id, entry.case_number, bundle_case_contract,
       {sql.share("contract_price")} AS contract_total,
       {sql.share("down_payment_amount")} AS opening_deposit,
       {sql.share("down_payment_received")} AS initial_payment
FROM {sql.CONTRACT_ENTRIES}
"""

FIRST_CASE_AMOUNTS = f"""
SELECT id AS decision_id, entry.case_number, entry.case_number_client_count,
       if(coalesce(entry.case_number_client_count, 1) = 1, contract_price, 0) AS contract_price,
       if(coalesce(entry.case_number_client_count, 1) = 1, down_payment_amount, 0)
           AS down_payment_amount
FROM {sql.CASE_ENTRIES}
"""

LEAD_OFFICES = f"""
SELECT id, form_filled_date, z.office_code AS serving_office,
       {sql.office("z.office_code", "form_filled_date")} AS office_code
FROM submissions LEFT JOIN (FROM lookups WHERE kind = 'office_zip') z USING (zip_code)
"""

MATTER_SIGNING_DATES = f"""
SELECT matter_id, intake_signed_date, open_date, signing_date
FROM matters JOIN ({parts.CONTRACTS_FROM_MATTERS}) ON matter_id = id
"""

CONSULTATION_DATES = f"""
SELECT id, matter_id, converted_date, consulta_scheduled_date, created_date, consulta_date
FROM intakes JOIN ({CONSULTATIONS_CRM}) ON intake_id = id
"""

REPORTED_SUBMISSION_IDS = f"""
SELECT intake_id, name, submission_id
FROM intakes JOIN ({INTAKE_SUBMISSION_MATCH}) ON intake_id = id
"""
