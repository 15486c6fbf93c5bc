"""DuckDB reference queries for the referential integrity and key collision checks."""

from caseload import sql_fragments as sql
from caseload.quality.links import FOREIGN_KEYS


def _link_audit_sql(fk: str, parent: str) -> str:
    table, column = fk.split(".")
    key_expr = sql.client_id(column) if column == "client" else column
    return f"""
    SELECT '{fk}' AS link, count(*) AS row_count, count(*) - count(pointer) AS null_rows,
           count(pointer) FILTER (dangling) AS orphan_rows,
           count(DISTINCT pointer) FILTER (dangling) AS orphan_keys
    FROM (SELECT pointer, pointer NOT IN (SELECT id FROM {parent}) AS dangling
          FROM (SELECT {key_expr} AS pointer FROM {table}))"""


BROKEN_LINK_AUDIT = " UNION ALL ".join(
    _link_audit_sql(*item) for item in FOREIGN_KEYS.items()
)

CASE_NUMBER_COLLISIONS = f"""
WITH cases AS (
    SELECT trim(case_number_identifier, '-') AS number, count(*) AS cases,
           count(DISTINCT case_number_identifier) AS identifiers,
           first(id ORDER BY created_at NULLS LAST, id) AS first_case_id
    FROM legacy_cases GROUP BY 1
),
decided AS (
    SELECT entry.case_number AS number, count(DISTINCT id) AS decisions
    FROM {sql.CONTRACT_ENTRIES} GROUP BY 1
),
listed AS (
    SELECT unique_case_identifier AS number, count(*) AS listings FROM legacy_contracts GROUP BY 1
)
SELECT number AS case_number, coalesce(cases, 0) AS case_count,
       coalesce(identifiers, 0) AS spellings, coalesce(decisions, 0) AS decision_count,
       coalesce(listings, 0) AS list_rows, first_case_id
FROM cases FULL JOIN decided USING (number) FULL JOIN listed USING (number)
WHERE number IS NOT NULL AND (case_count > 1 OR decision_count + list_rows > 1)
"""
