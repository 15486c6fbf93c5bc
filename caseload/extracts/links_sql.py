"""DuckDB reference queries for the join extracts."""

from caseload import sql_fragments as sql
from caseload.reports import contract_parts_sql as parts
from caseload.reports.case_register_sql import CASE_VERSIONS

LABELLED_DECISIONS = f"""
SELECT id, {sql.label("status", "status_id")} AS status,
       {sql.label("not_converted_reason", "d.not_converted_reason")} AS not_converted_reason,
       {sql.label("dnq_reason", "reason_for_dnq_id")} AS reason_for_dnq
FROM decisions d
"""

DECISION_STAFF = f"SELECT id, {parts.DECISION_ROLES} FROM decisions"

DECISION_CASES = f"""
SELECT id AS decision_id, status_id, entry.case_number, entry.case_type_id, entry.legacy_id
FROM {sql.CASE_ENTRIES}
"""

LEAD_QUALIFICATIONS = """
SELECT s.id AS submission_id, r.id AS screening_id, time_stamp AS intake_disposition_date, call_type
FROM submissions s
LEFT JOIN lead_reviews r ON r.submission_id = s.id AND stage = 'screening' AND intake_result_id = 1
"""

CLIENT_LIST_CASES = f"""
SELECT DISTINCT unique_case_identifier AS case_number, case_number_identifier AS identifier,
       c.id AS case_id
FROM {parts.CLIENT_LIST_JOINS}
"""

MATTER_PHONE_LINKS = """
SELECT m.id AS matter_id, client_phone_number AS phone, min(s.id) AS submission_id
FROM matters m LEFT JOIN submissions s ON phone_number = client_phone_number GROUP BY ALL
"""

FINAL_LEAD_DECISIONS = f"""
SELECT submission_id, id, status_id, {sql.to_utc("decided_at")} AS decided_at
FROM {sql.FINAL_DECISIONS} WHERE submission_id IS NOT NULL
"""

OPENING_MONTH_PAYMENTS = f"""
SELECT matter_id, p.id, amount, payment_date, last_day(open_date) AS deadline
FROM {sql.FEE_PAYMENTS} p JOIN matters m ON m.id = matter_id AND payment_date <= last_day(open_date)
"""

EARLIEST_CASES = f"""
SELECT case_number_identifier AS identifier, id AS case_id, created_at AS case_created_at
FROM {sql.EARLIEST_CASES} WHERE case_number_identifier IS NOT NULL
"""

CONTRACT_PER_CASE_NUMBER = f"""
SELECT DISTINCT ON (case_number) case_number, case_id, decision_id, signing_date
FROM ({parts.CONTRACTS_FROM_DECISIONS}) ORDER BY case_id NULLS LAST, decision_id
"""

CASE_NUMBER_MENTIONS = CASE_VERSIONS
