"""DuckDB reference queries for the work lists extracted from a database."""

from caseload.sync.repairs_sql import IN_ID_REPAIR_PERIOD, HAS_CORRUPT_ADDRESS

EXTRACT_DATABASE_WORK_LIST = f"""
SELECT id, crm_intake_id, form_filled_date, street_address, street_address_2, city, state, zip_code
FROM submissions WHERE {HAS_CORRUPT_ADDRESS}
"""

EXTRACT_ID_REPAIR_WORK_LIST = f"""
SELECT id, crm_intake_id, crm_account_id FROM submissions WHERE {IN_ID_REPAIR_PERIOD}
"""
