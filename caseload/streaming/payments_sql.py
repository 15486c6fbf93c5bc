"""DuckDB reference queries for the payment streams' tables after all input has been processed."""

from caseload.sql_fragments import CHARGES, local_day, total
from caseload.sync.deposits_sql import OPENING_DEPOSITS

STREAM_DAILY_RECEIPTS = f"""
SELECT {local_day("paid_on")} AS paid_day, coalesce(payment_status, 'UNKNOWN') AS payment_status,
       count(*) AS payments, {total("amount")} AS total_amount, max(amount) AS largest_amount
FROM {CHARGES} WHERE paid_on IS NOT NULL GROUP BY 1, 2
"""

STREAM_MONTH_END_DEPOSITS = f"SELECT * FROM {OPENING_DEPOSITS}"
