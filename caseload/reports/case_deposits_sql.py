"""DuckDB reference queries for the deposit report and its components."""

from caseload import sql_fragments as sql
from caseload.reports.case_deposits import CASE_DEPOSITS_LAYOUT
from caseload.reports.contract_list import CONTRACT_LIST_LAYOUT
from caseload.reports.contract_list_sql import ROWS_BY_GENERATION

PAID_ON_CASE = (
    f"(SELECT {sql.total('amount')} FROM {sql.COMPLETED} b WHERE b.case_id = c.id)"
)

CASE_DEPOSIT_BALANCES = f"""
WITH deposits(generation, case_ref, agreed, received) AS (
    SELECT 'matter', id, initial_deposit_total, initial_deposit_paid FROM matters
    UNION ALL
    SELECT 'client_list', c.id::VARCHAR, {sql.parse_amount("coalesce(deposit_amount, initial_deposit)")},
           {PAID_ON_CASE}
    FROM legacy_contracts
    JOIN legacy_cases c ON trim(case_number_identifier, '-') = unique_case_identifier
    UNION ALL
    SELECT 'decision', c.id::VARCHAR, {sql.share("down_payment_amount")}, {PAID_ON_CASE}
    FROM {sql.CONTRACT_ENTRIES}
    JOIN {sql.EARLIEST_CASES} c ON trim(case_number_identifier, '-') = entry.case_number
)
SELECT DISTINCT generation, case_ref, coalesce(agreed, 0) AS due, coalesce(received, 0) AS paid,
       least(due, paid) AS credited, (due - credited)::DECIMAL(28, 2) AS remaining
FROM deposits
"""

CASE_FIRST_MONTH_TAKINGS = f"""
WITH windows AS (
    SELECT id,
           (SELECT {sql.month("min(b.created_at)")}::TIMESTAMP FROM {sql.COMPLETED} b
            WHERE b.case_id = c.id) AS window_start,
           last_day(created_at)::TIMESTAMP AS window_end
    FROM legacy_cases c
)
SELECT id AS case_id, window_start, window_end, count(paid_on) AS payments,
       {sql.total("amount")} AS takings
FROM windows
LEFT JOIN {sql.COMPLETED} b ON b.case_id = id AND paid_on BETWEEN window_start AND window_end
GROUP BY 1, 2, 3
"""

FILE_REVIEWS = """
SELECT t.id AS case_id, k.code AS paralegal_code, k.name AS paralegal_name, t.completed_at
FROM (SELECT id, unnest(tasks, recursive := true) FROM legacy_cases) t
JOIN lookups k ON k.kind = 'task_staff' AND k.code = t.assigned_to
WHERE t.name = 'New File Review' AND k.code NOT IN (9001, 9002, 9003, 9004)
  AND k.user_type <> 'LAWYER'
"""

CASE_PARALEGAL = f"""
SELECT id AS case_id, paralegal_code, paralegal_name, completed_at
FROM legacy_cases LEFT JOIN ({FILE_REVIEWS}) r ON r.case_id = id
QUALIFY row_number() OVER (PARTITION BY id
                           ORDER BY completed_at, paralegal_name, paralegal_code) = 1
"""

CASE_OFFICE_CREDIT = f"""
WITH cases(origin, case_ref, opened, person_id, own_zip) AS (
    SELECT 'legacy', id::VARCHAR, created_at, {sql.client_id("client")}, NULL FROM legacy_cases
    UNION ALL
    SELECT 'matter', id, open_date, {sql.parse_int("client_legacy_id")}, client_zip_code
    FROM matters
)
SELECT origin, case_ref, z.code AS zip_entry, {sql.office("z.office_code", "opened")} AS office_code
FROM cases
LEFT JOIN people p ON p.id = person_id
LEFT JOIN (FROM lookups WHERE kind = 'office_zip') z ON z.zip_code IN (zip_mailing, own_zip)
"""

REPORT_CASE_DEPOSITS = f"""
WITH chosen AS MATERIALIZED (
    FROM ({ROWS_BY_GENERATION})
    QUALIFY row_number() OVER (
        PARTITION BY case_number
        ORDER BY cl_case_id, cl_opening_case_date, signing_date, disposition_id, generation,
                 {", ".join(CONTRACT_LIST_LAYOUT)}) = 1
),
detailed AS (
    SELECT r.* RENAME (cl_opening_case_date AS case_created_at, sd_case_type AS case_type,
                       case_type AS case_sub_type, full_name AS client_name,
                       cl_address AS client_address, phone_number AS client_phone_number,
                       sd_consulta_date AS consulta_scheduled_date),
           CASE WHEN r.department IN ('Family', 'Removal') THEN r.department || ' Attorney' END
               AS assigned_attorney,
           c.case_number AS case_name, coalesce(sd_opening_deposit, 0) AS due,
           if(m.id IS NULL, {PAID_ON_CASE}, coalesce(sd_initial_payment, 0)) AS paid,
           if(m.id IS NULL, coalesce(takings, 0), iolta_deposits_total)
               AS transactions_running_total,
           d.bundle_case_contract AS bundle, list_min(p.contract_numbers) AS contract_number,
           paralegal_name AS paralegal_assigned, q.call_type,
           {sql.staff_name("work_email", "q.screener_owner")} AS screener_author,
           (SELECT coalesce(min({sql.office("z.office_code", "r.cl_opening_case_date")}), 'VIRTUAL')
            FROM lookups z
            WHERE kind = 'office_zip' AND z.zip_code IN (zip_mailing, client_zip_code))
               AS office_code,
           (SELECT min(work_email) FROM lookups
            WHERE kind = 'staff'
              AND (crm_user_id = strategy_specialist OR staff_id = consulted_by_id))
               AS strategy_specialist_email,
           format('https://crm.example/matter/{{}}/view', m.id) AS crm_matter_url,
           format('https://crm.example/intake/{{}}/view', m.intake_id) AS crm_intake_url,
           m.id AS crm_id, matter_number, client_account_number,
           iolta_deposits_total AS iolta_transactions_total,
           intake_signed_date AS contract_signed_date
    FROM chosen r
    LEFT JOIN legacy_cases c ON c.id = cl_case_id
    LEFT JOIN ({CASE_FIRST_MONTH_TAKINGS}) t ON t.case_id = cl_case_id
    LEFT JOIN ({CASE_PARALEGAL}) g ON g.case_id = cl_case_id
    LEFT JOIN people p ON p.id = client_id_cl
    LEFT JOIN matters m ON m.id = r.crm_account_id
    LEFT JOIN decisions d ON d.id = disposition_id AND generation <> 'client_list'
    LEFT JOIN (SELECT DISTINCT ON (submission_id) * FROM {sql.QUALIFIED_SCREENINGS}
               WHERE submission_id IN (SELECT id FROM submissions) ORDER BY id) q
           ON q.submission_id = r.submission_id
)
SELECT {", ".join(CASE_DEPOSITS_LAYOUT)}
FROM (SELECT *, least(paid, due) AS deposit_running_total,
             (due - least(paid, due))::DECIMAL(28, 2) AS remaining_balance
      FROM detailed)
"""
