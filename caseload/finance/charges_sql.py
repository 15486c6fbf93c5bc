"""DuckDB reference queries for duplicate and failed charges."""

from caseload.sql_fragments import CHARGES, COMPLETED

DOUBLE_CHARGE_RUNS = f"""
WITH gaps AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY case_id, amount ORDER BY created_at)
                           + INTERVAL 10 MINUTE AS after_gap
    FROM {COMPLETED} WHERE case_id IS NOT NULL AND created_at IS NOT NULL AND amount > 0
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY case_id, amount ORDER BY created_at)
              AS run
    FROM gaps
)
SELECT case_id, amount, min(created_at) AS first_at, max(created_at) AS last_at,
       count(*) AS charges, (sum(amount) - amount)::DECIMAL(28, 2) AS excess
FROM numbered GROUP BY case_id, amount, run HAVING count(*) > 1
"""

FAILED_PAYMENT_RECOVERY = f"""
WITH failures AS (
    SELECT case_id, amount, paid_on AS failed_at, count(*) AS attempts
    FROM {CHARGES}
    WHERE payment_status = 'FAILED' AND case_id IS NOT NULL AND amount IS NOT NULL
      AND paid_on IS NOT NULL
    GROUP BY ALL
)
SELECT f.*, min(b.paid_on) AS recovered_at, count(b.paid_on) > 0 AS recovered
FROM failures f
LEFT JOIN {COMPLETED} b ON b.case_id = f.case_id AND b.amount = f.amount
                       AND b.paid_on > failed_at AND b.paid_on <= failed_at + INTERVAL 14 DAY
GROUP BY ALL
"""
