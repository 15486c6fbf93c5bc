"""DuckDB reference queries for the cash receipt analyses."""

from caseload import sql_fragments as sql

MONTHLY_CASH_RECEIPTS = f"""
WITH receipts(paid_in, legacy, crm) AS (
    SELECT {sql.month("paid_on")}, amount, NULL FROM {sql.COMPLETED}
    UNION ALL SELECT {sql.month("payment_date")}, NULL, amount FROM {sql.SETTLED_PAYMENTS}
),
months AS (
    SELECT unnest(generate_series(min(paid_in), max(paid_in), INTERVAL 1 MONTH))::DATE AS month
    FROM receipts
),
totals AS (
    SELECT month, {sql.total("legacy")} AS legacy_amount, {sql.total("crm")} AS crm_amount,
           {sql.total("coalesce(legacy, crm)")} AS total_amount
    FROM months LEFT JOIN receipts ON paid_in = month GROUP BY month
)
SELECT *,
       (sum(total_amount) OVER (PARTITION BY year(month) ORDER BY month))::DECIMAL(28, 2)
           AS year_to_date,
       (total_amount - lag(total_amount) OVER (ORDER BY month))::DECIMAL(28, 2) AS change_amount
FROM totals
"""

BILLING_RUNNING_TOTALS = f"""
SELECT *, (sum(amount) OVER w)::DECIMAL(28, 2) AS running_total,
       (sum(amount) OVER (w RANGE 30 * 86400000000 - 1 PRECEDING))::DECIMAL(28, 2)
           AS trailing_30_days
FROM (SELECT case_id, paid_on, count(*) AS payments, {sql.total("amount")} AS amount
      FROM {sql.COMPLETED} WHERE case_id IS NOT NULL AND paid_on IS NOT NULL GROUP BY 1, 2)
WINDOW w AS (PARTITION BY case_id ORDER BY epoch_us(paid_on))
"""

COLLECTION_COHORTS = f"""
WITH cases AS (
    SELECT id, {sql.month("created_at")} AS cohort,
           count(*) OVER (PARTITION BY {sql.month("created_at")}) AS cohort_cases
    FROM legacy_cases WHERE created_at IS NOT NULL
),
months AS (
    SELECT cohort, greatest(date_diff('month', cohort, paid_on), 0)::INT AS month_no, cohort_cases,
           count(DISTINCT id) AS paying_cases, count(DISTINCT id) / cohort_cases AS paying_share,
           {sql.total("amount")} AS collected
    FROM cases JOIN {sql.COMPLETED} ON case_id = id WHERE paid_on IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, (sum(collected) OVER (PARTITION BY cohort ORDER BY month_no))::DECIMAL(28, 2)
          AS collected_to_date
FROM months
"""

CLIENT_LIFETIME_VALUE = f"""
WITH cases AS (SELECT id AS case_id, {sql.client_id("client")} AS owner FROM legacy_cases),
own_matters AS (
    SELECT id AS matter_id, {sql.parse_int("client_legacy_id")} AS owner FROM matters
),
totals AS (
    SELECT p.id AS person_id,
           (SELECT count(*) FROM cases WHERE owner = p.id) AS case_count,
           (SELECT count(*) FROM own_matters WHERE owner = p.id) AS matter_count,
           (SELECT {sql.total("amount")} FROM cases JOIN {sql.COMPLETED} USING (case_id)
            WHERE owner = p.id) AS legacy_paid,
           (SELECT {sql.total("amount")} FROM own_matters JOIN {sql.SETTLED_PAYMENTS} USING (matter_id)
            WHERE owner = p.id) AS crm_paid
    FROM people p
)
SELECT *, (legacy_paid + crm_paid)::DECIMAL(28, 2) AS total_paid,
       case_count * matter_count > 0 AS returning_client
FROM totals
"""
