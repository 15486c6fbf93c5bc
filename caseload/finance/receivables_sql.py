"""DuckDB reference query for receivables per client account."""

from caseload import sql_fragments as sql


def _normalize_case_number(raw_number: str) -> str:
    return f"nullif(trim(replace({raw_number}, ' ', ''), '-'), '')"


_MATTER_NUMBER = _normalize_case_number(sql.case_number("display_name"))

CLIENT_RECEIVABLES = f"""
WITH mentions(place, number, worth) AS (
    SELECT 1, {_MATTER_NUMBER}, contract_total FROM matters
    UNION ALL
    SELECT 2, {_normalize_case_number("list_min([entry.case_number FOR entry IN case_numbers])")}, contract_price
    FROM decisions WHERE {sql.IS_CONTRACT}
    UNION ALL
    SELECT 3, {_normalize_case_number("unique_case_identifier")}, {sql.parse_amount("contract_total")}
    FROM legacy_contracts
),
agreed AS (
    SELECT split_part(number, '-', 1) AS account, count(*) AS contracts,
           {sql.total("worth")} AS contract_value
    FROM (SELECT DISTINCT ON (number) * FROM mentions WHERE number IS NOT NULL
          ORDER BY worth IS NULL, place, worth DESC)
    GROUP BY account
),
payments(number, amount, paid_day) AS (
    SELECT {_normalize_case_number("case_number_identifier")}, amount, paid_on::DATE
    FROM {sql.COMPLETED} b JOIN legacy_cases c ON c.id = b.case_id
    UNION ALL
    SELECT {_MATTER_NUMBER}, amount, payment_date
    FROM {sql.FEE_PAYMENTS} p JOIN matters m ON m.id = p.matter_id
)
SELECT account, contracts, contract_value, {sql.total("amount")} AS paid,
       (contract_value - paid)::DECIMAL(28, 2) AS balance,
       max(paid_day) FILTER (amount > 0) AS last_paid_on
FROM agreed LEFT JOIN payments ON split_part(number, '-', 1) = account
GROUP BY account, contracts, contract_value
"""
