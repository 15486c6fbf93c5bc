"""DuckDB reference queries for the filter extracts."""

from caseload import sql_fragments as sql
from caseload.reports.case_deposits_sql import FILE_REVIEWS
from caseload.sources.crm_export_sql import INTAKE_RECORDS
from caseload.sync.records_sql import FILTERED_INTAKES
from caseload.sync.repairs_sql import IN_ID_REPAIR_PERIOD, HAS_CORRUPT_ADDRESS

SETTLED_FEE_PAYMENTS = (
    f"SELECT id, matter_id, amount, payment_date FROM {sql.FEE_PAYMENTS}"
)

RECENT_MATTERS = """
SELECT id, open_date, iolta_deposits_total FROM matters WHERE open_date >= DATE '2024-11-01'
"""

ID_REPAIR_CANDIDATES = f"""
SELECT id, form_filled_date, crm_intake_id, crm_account_id
FROM submissions WHERE {IN_ID_REPAIR_PERIOD}
"""

REAL_CLIENT_RECORDS = f"""
SELECT page_id, record_no, id, client_name FROM {INTAKE_RECORDS}
WHERE client_name IS NULL OR NOT regexp_matches(lower(client_name), 'test|train')
"""

MATTERS_FROM_INTAKES = """
SELECT id, intake_id, created_by_id FROM matters
WHERE intake_id IS NOT NULL AND starts_with(created_by_id, 'k5U000000IMPORT') IS NOT TRUE
"""

ELIGIBLE_INTAKE_RECORDS = f"""
SELECT page_id, record_no, id, client_status, consulta_qa_status FROM {FILTERED_INTAKES}
"""

DAMAGED_ADDRESSES = f"""
SELECT id, crm_intake_id, street_address, street_address_2, city, state, zip_code
FROM submissions WHERE {HAS_CORRUPT_ADDRESS}
"""

ELIGIBLE_FILE_REVIEWS = FILE_REVIEWS

FIRST_CASES_OF_CONTRACTS = f"""
SELECT id AS decision_id, entry.case_number FROM {sql.CASE_ENTRIES} WHERE entry.case_number LIKE '%-1'
"""
