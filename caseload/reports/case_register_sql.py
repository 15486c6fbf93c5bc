"""DuckDB reference queries for the case number register."""

from caseload import sql_fragments as sql

CASE_VERSIONS = f"""
SELECT 'decision' AS generation, id::VARCHAR AS source_id, entry.case_number,
       signing_date AS recorded_date
FROM {sql.CONTRACT_ENTRIES}
UNION SELECT 'client_list', NULL, unique_case_identifier, signing_date FROM legacy_contracts
UNION SELECT 'matter', id, {sql.case_number("display_name")}, open_date FROM matters
"""

CASE_REGISTER_VIEW = f"""
SELECT case_number, generation, source_id, recorded_date,
       count(*) OVER (PARTITION BY case_number) AS versions
FROM ({CASE_VERSIONS})
QUALIFY row_number() OVER (PARTITION BY case_number
                           ORDER BY recorded_date, generation, source_id) = 1
"""
