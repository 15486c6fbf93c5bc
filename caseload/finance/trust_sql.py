"""DuckDB reference queries for the trust account analyses."""

from caseload.sql_fragments import FEE_PAYMENTS, total

_LEDGER = f"(FROM {FEE_PAYMENTS} WHERE matter_id IS NOT NULL AND payment_date <= DATE '2025-01-24')"

DEPOSIT_PAYOFF_DATES = f"""
WITH payments AS (
    SELECT matter_id, payment_date, amount,
           sum(amount) OVER (PARTITION BY matter_id ORDER BY payment_date) AS through_day
    FROM {FEE_PAYMENTS} WHERE amount IS NOT NULL AND payment_date IS NOT NULL
)
SELECT id AS matter_id, initial_deposit_total AS due, {total("amount")} AS paid_total,
       min(payment_date) FILTER (through_day >= initial_deposit_total) AS paid_off_on,
       (paid_off_on - open_date)::INT AS days_to_pay
FROM matters LEFT JOIN payments p ON p.matter_id = id
WHERE initial_deposit_total > 0 GROUP BY id, initial_deposit_total, open_date
"""

DEPOSIT_AGING = f"""
WITH owing AS (
    SELECT coalesce(nullif(department, ''), 'unknown') AS department,
           DATE '2025-01-24' - open_date AS days_open,
           initial_deposit_total - (SELECT {total("amount")} FROM {_LEDGER} WHERE matter_id = m.id)
               AS remainder
    FROM matters m WHERE open_date <= DATE '2025-01-24' AND initial_deposit_total > 0
)
SELECT department,
       CASE WHEN days_open > 90 THEN '91+' WHEN days_open > 60 THEN '61-90'
            WHEN days_open > 30 THEN '31-60' ELSE '0-30' END AS bucket,
       count(*) AS matter_count, {total("remainder")} AS outstanding,
       max(days_open)::INT AS oldest_days
FROM owing WHERE remainder > 0 GROUP BY 1, 2
"""

TRUST_RECONCILIATION = f"""
SELECT * FROM (
    SELECT coalesce(m.id, p.matter_id) AS matter_id, coalesce(matter_fee_paid, 0) AS recorded,
           {total("amount")} AS ledger_total,
           (recorded - ledger_total)::DECIMAL(28, 2) AS difference,
           count(p.id) AS payments,
           CASE WHEN m.id IS NULL THEN 'unknown_matter' WHEN difference > 0 THEN 'overstated'
                WHEN difference < 0 THEN 'understated' END AS finding
    FROM matters m FULL JOIN {_LEDGER} p ON p.matter_id = m.id
    GROUP BY m.id, p.matter_id, matter_fee_paid
) WHERE finding IS NOT NULL
"""
