"""DuckDB reference queries for the business review reports."""

from caseload import sql_fragments as sql
from caseload.reports.contract_list_sql import LEGACY_ROWS, matter_rows

REPORT_BUSINESS_REVIEW = f"{LEGACY_ROWS} UNION {matter_rows('review_')}"

ARCHIVE_LIVE_UNION = f"""
SELECT id AS case_ref, open_date AS recorded_date, case_type, contract_total,
       {sql.age("client_dob")} AS age
FROM matters
UNION
SELECT id, open_date, case_type, contract_total, {sql.age("client_dob", 20240831)}
FROM matters WHERE open_date < DATE '2024-09-01'
UNION
SELECT unique_case_identifier, signing_date, case_type, {sql.parse_amount("contract_total")}, NULL
FROM legacy_contracts
"""

MONTHLY_BUSINESS_REVIEW = f"""
WITH signed(era, signed_on, price, paid) AS (
    SELECT 'decision', signing_date, contract_price, down_payment_received
    FROM decisions WHERE {sql.IS_CONTRACT} AND len(case_numbers) > 0
    UNION ALL
    SELECT 'client_list', signing_date, {sql.parse_amount("contract_total")},
           {sql.parse_amount("initial_deposit")}
    FROM (SELECT DISTINCT * FROM legacy_contracts)
    UNION ALL
    SELECT 'matter', open_date, contract_total, initial_deposit_paid FROM matters
)
SELECT coalesce(signed_in, 'all') AS month, coalesce(era, 'all') AS generation,
       count(*) AS contracts, {sql.total("price")} AS contract_value,
       {sql.total("paid")} AS initial_payments
FROM (SELECT *, strftime(signed_on, '%Y-%m') AS signed_in FROM signed WHERE signed_on IS NOT NULL)
GROUP BY CUBE (signed_in, era) HAVING count(*) > 0
"""
