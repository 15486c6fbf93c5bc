"""DuckDB reference query for the month-end caseload."""

CASELOAD_AT_MONTH_END = """
WITH entries AS (
    SELECT id, instant, min(activity) AS activity
    FROM (SELECT id, unnest(timeline, recursive := true) FROM legacy_cases)
    WHERE activity IS NOT NULL AND instant IS NOT NULL GROUP BY ALL
),
standings AS (
    SELECT id, first_day, arg_max(activity, instant) AS status,
           arg_max(activity, instant) FILTER (instant < first_day) AS status_before
    FROM generate_series(DATE '2022-01-01', DATE '2025-02-01', INTERVAL 1 MONTH) months(first_day)
    JOIN entries ON instant < first_day + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT first_day::DATE AS month, status, count(*) AS case_count,
       count(*) FILTER (status IS DISTINCT FROM status_before) AS entered
FROM standings GROUP BY ALL
"""
