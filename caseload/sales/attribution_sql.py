"""DuckDB reference SQL for attributing matters to web forms."""

from caseload.sql_fragments import phone

LAST_TOUCH_ATTRIBUTION = f"""
SELECT m.id AS matter_id, count(s.id) AS touches,
       last(s.id ORDER BY s.form_filled_date, s.id) AS submission_id,
       max(s.form_filled_date) AS form_filled_date,
       last(s.marketing_source ORDER BY s.form_filled_date, s.id) AS marketing_source,
       first(s.marketing_source ORDER BY s.form_filled_date, s.id) AS first_source
FROM matters m
LEFT JOIN submissions s
       ON nullif({phone("phone_number")}, '0000000000') = {phone("client_phone_number")}
      AND s.form_filled_date <= created_timestamp
GROUP BY m.id
"""
