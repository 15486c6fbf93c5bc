"""DuckDB reference queries for the jobs that update payment totals on matters."""

from caseload.sql_fragments import FEE_PAYMENTS, SETTLED_PAYMENTS

OPENING_DEPOSITS = f"""(
    SELECT m.id AS matter_id, count(p.id) AS payments,
           (CASE count(p.id) WHEN 0 THEN 0 ELSE sum(p.amount) END)::DECIMAL(18, 2)
               AS iolta_deposits_total,
           max(p.payment_date) AS last_payment_date
    FROM matters m
    LEFT JOIN {FEE_PAYMENTS} p ON p.matter_id = m.id AND p.payment_date <= last_day(m.open_date)
    WHERE m.open_date >= DATE '2024-11-01'
    GROUP BY m.id
)"""

SYNC_MONTH_END_DEPOSITS = f"""
SELECT m.id, m.open_date,
       if(d.matter_id IS NULL, m.iolta_deposits_total, d.iolta_deposits_total)
           AS iolta_deposits_total,
       CASE WHEN payments > 0 THEN 'updated' WHEN payments = 0 THEN 'no_payments'
            ELSE 'skipped' END AS outcome
FROM matters m LEFT JOIN {OPENING_DEPOSITS} d ON d.matter_id = m.id
"""

PATCH_MATTER_FEE_TOTALS = f"""
WITH patch AS (
    SELECT matter_id,
           (sum(amount) FILTER (lower(invoice_type) = 'matter fee'))::DECIMAL(18, 2) AS matter_fees,
           (sum(amount) FILTER (lower(invoice_type) = 'filing fee'))::DECIMAL(18, 2) AS filing_fees
    FROM {SETTLED_PAYMENTS} WHERE matter_id IS NOT NULL GROUP BY matter_id
)
SELECT coalesce(m.id, matter_id) AS id, matter_number, status,
       if(matter_id IS NULL, m.matter_fee_paid, matter_fees) AS matter_fee_paid,
       if(matter_id IS NULL, m.filing_fee_paid, filing_fees) AS filing_fee_paid,
       iolta_deposits_total,
       CASE WHEN matter_id IS NULL THEN 'kept' WHEN m.id IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM matters m FULL JOIN patch ON matter_id = m.id
"""
