"""DuckDB reference query for the billing snapshot manifest."""

from caseload.sql_fragments import CHARGES, total

PUBLISH_BILLING_SNAPSHOT = f"""
SELECT coalesce(strftime(paid_on, '%Y-%m'), 'none') AS paid_month, count(*) AS row_count,
       count(DISTINCT case_id) AS case_count, {total("amount")} AS total_amount
FROM {CHARGES} GROUP BY 1
"""
