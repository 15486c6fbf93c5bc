"""DuckDB reference queries that measure errors caused by the reports' business rules."""

from caseload import sql_fragments as sql

MISSTATED_CONTRACTS = f"""
WITH shares AS (
    SELECT DISTINCT id AS decision_id, entry.case_number,
           coalesce(contract_price, 0) AS agreed_price,
           coalesce(down_payment_amount, 0) AS agreed_deposit,
           {sql.share("contract_price")} AS price, {sql.share("down_payment_amount")} AS deposit
    FROM {sql.CONTRACT_ENTRIES} WHERE entry.case_number IS NOT NULL
)
SELECT decision_id, agreed_price, agreed_deposit, count(*) AS cases,
       {sql.total("price")} AS reported_price, {sql.total("deposit")} AS reported_deposit
FROM shares GROUP BY 1, 2, 3
HAVING reported_price <> agreed_price OR reported_deposit <> agreed_deposit
"""

DOUBTFUL_PHONE_LINKS = f"""
WITH forms AS (
    SELECT id, phone_number, nullif({sql.phone("phone_number")}, '0000000000') AS digits
    FROM submissions
),
links AS (
    SELECT id AS matter_id, client_phone_number AS phone,
           (SELECT min(id) FROM forms WHERE phone_number = client_phone_number) AS reported_id,
           (SELECT min(id) FROM forms WHERE digits = {sql.phone("client_phone_number")})
               AS normalised_id
    FROM matters
)
SELECT *, CASE WHEN normalised_id < reported_id THEN 'earlier_form_missed'
               WHEN normalised_id IS NOT NULL THEN 'missed' ELSE 'not_a_real_number' END AS finding
FROM links WHERE reported_id IS DISTINCT FROM normalised_id
"""

STALE_TRUST_DEPOSITS = f"""
SELECT m.id AS matter_id, open_date, iolta_deposits_total AS stored_total,
       if(count(p.id) = 0, 0, sum(amount))::DECIMAL(28, 2) AS ledger_total,
       open_date >= DATE '2024-11-01' AS next_sync_fixes
FROM matters m LEFT JOIN {sql.FEE_PAYMENTS} p ON p.matter_id = m.id AND payment_date <= last_day(open_date)
WHERE open_date IS NOT NULL GROUP BY 1, 2, 3
HAVING coalesce(stored_total, 0) <> coalesce(ledger_total, 0)
"""

LATE_BILLING_ENTRIES = f"""
SELECT {sql.month("paid_on")} AS month, {sql.total("amount")} AS collected,
       count(*) FILTER (is_late) AS late_entries,
       {sql.total("if(is_late, amount, NULL)")} AS entered_late,
       (max(created_at::DATE - last_day(paid_on)) FILTER (is_late))::INT AS most_days_late
FROM (SELECT *, {sql.month("created_at")} > paid_on AS is_late FROM {sql.COMPLETED})
WHERE paid_on IS NOT NULL GROUP BY 1
"""
