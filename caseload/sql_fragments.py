"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Each job module has a companion ``*_sql`` module of reference queries, in constants named after the
jobs, that produce the same results under default settings. The queries favor simplicity, using
correlated subqueries, ``OR`` joins and recursion. Tests compare job output against them; the jobs
themselves never run this SQL.
"""

IS_CONTRACT = "status_id IN (1, 5, 6)"
IS_SETTLED = "lower(status) IN ('completed', 'success')"
IN_LEGACY_PERIOD = """decided_at BETWEEN TIMESTAMPTZ '2024-04-15 05:00:00+00'
                                     AND TIMESTAMPTZ '2024-07-28 05:00:00+00'"""

CHARGES = """(SELECT * REPLACE (TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2)) AS amount)
              FROM billing)"""
COMPLETED = f"(FROM {CHARGES} WHERE payment_status = 'COMPLETED')"
SETTLED_PAYMENTS = f"(SELECT DISTINCT * FROM crm_payments WHERE {IS_SETTLED})"
FEE_PAYMENTS = f"(FROM {SETTLED_PAYMENTS} WHERE lower(invoice_type) = 'matter fee')"

CASE_ENTRIES = """(SELECT *, unnest(CASE WHEN len(case_numbers) > 0 THEN case_numbers ELSE [NULL] END)
                        AS entry
              FROM decisions)"""
CONTRACT_ENTRIES = f"(FROM {CASE_ENTRIES} WHERE {IS_CONTRACT})"
FINAL_DECISIONS = """(FROM decisions
                      WHERE id IN (SELECT max(id) FROM decisions GROUP BY submission_id))"""
EARLIEST_CASES = """(SELECT DISTINCT ON (case_number_identifier) * FROM legacy_cases
                     ORDER BY created_at NULLS LAST, id)"""
QUALIFIED_SCREENINGS = (
    "(FROM lead_reviews WHERE stage = 'screening' AND intake_result_id = 1)"
)


def total(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(28, 2)"


def parse_amount(text: str) -> str:
    cleaned = f"trim(translate({text}, '$,', ''), ' ')"
    return rf"""CASE WHEN regexp_full_match({cleaned}, '[+-]?(\d+\.?\d*|\.\d+)')
                     THEN TRY_CAST({cleaned} AS DECIMAL(18, 2)) END"""


def parse_int(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN TRY_CAST({text} AS BIGINT) END"


def json_text(document: str, key: str) -> str:
    return f"json_extract_string(CASE WHEN json_valid({document}) THEN {document} END, '$.{key}')"


def client_id(document: str) -> str:
    raw_id = f"json_extract(CASE WHEN json_valid({document}) THEN {document} END, '$.id')::VARCHAR"
    return rf"""CASE WHEN regexp_full_match({raw_id}, '-?\d+|"\d+"')
                     THEN TRY_CAST(trim({raw_id}, '"') AS BIGINT) END"""


def phone(text: str) -> str:
    digits = f"regexp_replace({text}, '[^0-9]', '', 'g')"
    return f"CASE WHEN length({digits}) >= 10 THEN right({digits}, 10) END"


def source(text: str) -> str:
    return f"coalesce(nullif(lower(trim({text}, ' ')), ''), 'unknown')"


def month(date: str) -> str:
    return f"date_trunc('month', {date})::DATE"


def local_day(timestamp: str) -> str:
    return f"({timestamp} - INTERVAL 6 HOUR)::DATE"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def age(birth_date: str, as_of: int = 20250228) -> str:
    return f"floor(({as_of} - strftime({birth_date}, '%Y%m%d')::INT) / 10000)::INT"


def parse_date(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'
                     THEN TRY_CAST({text} AS DATE) END"""


def case_number(display_name: str) -> str:
    first, second = (
        f"trim(string_split({display_name}, ' - ')[{n}], ' ')" for n in (1, 2)
    )
    return f"{first} || ' - ' || coalesce({second}, '')"


def sub_type(text: str) -> str:
    return rf"regexp_replace({text}, '[[:space:]]\d\d$', '')"


def label(kind: str, code: str) -> str:
    key = "staff_id" if kind == "strategist" else "code"
    return (
        f"(SELECT k.name FROM lookups k WHERE k.kind = '{kind}' AND k.{key} = {code})"
    )


def staff_name(column: str, value: str) -> str:
    return f"""(SELECT min(k.f_name || ' ' || k.l_name) FROM lookups k
                WHERE k.kind = 'staff' AND k.{column} = {value})"""


def share(amount: str) -> str:
    return f"""CASE WHEN suffix(entry.case_number, '-1') THEN {amount}
                    WHEN entry.case_number IS NULL OR bundle_case_contract IS NOT FALSE THEN 0
                    ELSE contract_price END"""


def office(code: str, open_date: str) -> str:
    return f"""coalesce((
        SELECT launch.office
        FROM (VALUES ('SAT', NULL), ('HOU', DATE '2023-06-03'), ('DAL', DATE '2023-07-08'),
                     ('ATX', DATE '2023-08-05'), ('MCTX', DATE '2023-11-10'),
                     ('PHX', DATE '2024-04-27')) launch(office, opening_day)
        WHERE launch.office = {code} AND (opening_day IS NULL OR opening_day <= {open_date})
    ), 'VIRTUAL')"""
