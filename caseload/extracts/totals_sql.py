"""DuckDB reference queries for the aggregate extracts."""

from caseload import sql_fragments as sql
from caseload.reports.case_deposits_sql import PAID_ON_CASE, REPORT_CASE_DEPOSITS
from caseload.reports.contract_parts_sql import DECISION_JOINS

LAST_REVIEW_MARKS = """
SELECT submission_id, stage, max(id) AS last_id, max(time_stamp) AS last_at
FROM lead_reviews GROUP BY ALL
"""

FIRST_FORM_MARKS = """
SELECT person_id, min(id) AS first_id, min(form_filled_date) AS earliest_form_date
FROM submissions GROUP BY ALL
"""

MATTER_FEES_COLLECTED = f"""
SELECT id, (SELECT if(count(*) = 0, 0, sum(amount))::DECIMAL(28, 2) FROM {sql.FEE_PAYMENTS}
            WHERE matter_id = m.id) AS collected
FROM matters m
"""

CREDITED_DOWN_PAYMENTS = f"""
SELECT d.id AS decision_id, entry.case_number, c.id AS case_id, down_payment_amount,
       least({PAID_ON_CASE}, coalesce(down_payment_amount, 0)) AS credited
FROM {DECISION_JOINS}
"""

FIRST_PAYMENT_MONTHS = f"""
SELECT case_id, {sql.month("min(created_at)")} AS first_month FROM {sql.COMPLETED} GROUP BY case_id
"""

FIRST_CASE_PAYMENTS = """
SELECT id AS case_id, (SELECT min(paid_on) FROM billing b WHERE b.case_id = id) AS first_paid_on
FROM legacy_cases
"""

DEPOSITS_BY_OFFICE = f"""
SELECT office_code, count(*) AS cases, {sql.total("deposit_running_total")} AS credited,
       {sql.total("remaining_balance")} AS remaining
FROM ({REPORT_CASE_DEPOSITS}) GROUP BY office_code
"""
