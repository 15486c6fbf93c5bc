"""DuckDB reference queries for the cleaning, casting and formatting extracts."""

from caseload import sql_fragments as sql
from caseload.reports.contract_parts_sql import CLIENT_LIST_MONEY

LEAD_MAILING_LABELS = """
SELECT id, first_name || ' ' || last_name AS full_name,
       format('{}, {}, {}, {}', street_address, city, state, zip_code) AS address
FROM submissions
"""

MATTER_LINKS = """
SELECT id, format('https://crm.example/matter/{}/view', id) AS matter_url,
       format('https://crm.example/intake/{}/view', intake_id) AS intake_url
FROM matters
"""

MATTER_CASE_NUMBERS = f"""
SELECT id, display_name, {sql.case_number("display_name")} AS case_number FROM matters
"""

TRIMMED_CASE_NUMBERS = """
SELECT id, case_number_identifier, trim(case_number_identifier, '-') AS case_number
FROM legacy_cases
"""

INTAKE_SERIALS = f"""
SELECT id, name, {sql.parse_int("ltrim(name, 'INT-')")} AS serial FROM intakes
"""

INTAKE_NUMBERS = """
SELECT id, name,
       TRY_CAST(array_to_string(regexp_extract_all(name, '[0-9]'), '') AS BIGINT) AS intake_number
FROM intakes
"""

MATTER_SUB_TYPES = f"""
SELECT id, case_sub_type, {sql.sub_type("case_sub_type")} AS sub_type FROM matters
"""

CLIENT_LIST_AMOUNTS = f"""
SELECT unique_case_identifier AS case_number, {CLIENT_LIST_MONEY} FROM legacy_contracts l
"""

SHORT_INTAKE_IDS = "SELECT id, left(id, -3) AS short_id FROM intakes"

MATTER_STATUSES = "SELECT id, status, upper(status) AS case_status FROM matters"

CLIENT_AGES = f"""
SELECT id AS person_id, {sql.parse_date("date_of_birth")} AS birth_date,
       {sql.age("birth_date")} AS age
FROM people
"""

LOCAL_INTAKE_DATES = f"""
SELECT id, created_date, {sql.local_day("created_date")} AS created_on FROM intakes
"""

CASE_OPENING_MONTHS = f"""
SELECT id, {sql.month("created_at")} AS first_day,
       (first_day + INTERVAL 1 MONTH)::DATE - 1 AS last_day
FROM legacy_cases
"""

DEPOSIT_DEADLINES = (
    "SELECT id, open_date, last_day(open_date)::VARCHAR AS deadline FROM matters"
)

MATTER_DEPOSIT_BALANCES = """
SELECT id, least(paid, due)::DECIMAL(28, 2) AS credited,
       greatest(due - paid, 0)::DECIMAL(28, 2) AS remaining
FROM (SELECT id, coalesce(initial_deposit_paid, 0) AS paid,
             coalesce(initial_deposit_total, 0) AS due
      FROM matters)
"""

STATED_DEPARTMENTS = "SELECT id, nullif(department, '') AS department FROM matters"

RETYPED_MATTERS = f"""
SELECT id, {sql.parse_int("client_legacy_id")} AS client_id, open_date::TIMESTAMP AS open_date,
       consulta_scheduled_date::DATE AS consulta_scheduled_date,
       contract_total::DOUBLE AS contract_total
FROM matters
"""

CASE_CLIENT_FIELDS = f"""
SELECT id, {sql.json_text("client", "id")} AS client_id,
       {sql.json_text("client", "name")} AS client_name
FROM legacy_cases
"""
