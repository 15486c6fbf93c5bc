"""DuckDB SQL for parsing the CRM export, shared by the reference queries of downstream jobs."""

from caseload.functions.money import MONEY
from caseload.sources.crm_export import BRIDGE, INTAKE, MATTER, RecordSchema
from caseload.sources.schemas import DATE, BOOLEAN, INT, TIMESTAMP
from caseload.sql_fragments import parse_date, to_utc

PAGES = """(
    SELECT *, CASE WHEN json_type(doc, '$.records') = 'ARRAY'
                   THEN json_extract(doc, '$.records[*]') END AS records
    FROM (SELECT page_id, crm_object, fetched_at, CASE WHEN json_valid(body) THEN body END AS doc
          FROM crm_pages)
)"""


def _cast_sql(expr: str, data_type: str) -> str:
    is_number = rf"regexp_full_match({expr}, '[+-]?[\d.]+([eE][+-]?\d+)?')"
    is_integer = rf"regexp_full_match({expr}, '[+-]?\d+(\.0+)?')"
    casts = {
        MONEY: f"CASE WHEN {is_number} THEN TRY_CAST({expr} AS DECIMAL(18, 2)) END",
        INT: f"CASE WHEN {is_integer} THEN TRY_CAST({expr} AS INT) END",
        BOOLEAN: f"CASE {expr} WHEN 'true' THEN true WHEN 'false' THEN false END",
        DATE: parse_date(expr),
        TIMESTAMP: to_utc(f"try_strptime({expr}, '%Y-%m-%dT%H:%M:%S.%g%z')"),
    }
    return casts[data_type]


def _build_records_sql(schema: RecordSchema) -> str:
    paths = ", ".join(
        repr(".".join(["$", *schema.path(name)])) for name in schema.fields
    )
    raw_cols = ", ".join(
        f"texts[{i}] AS {name}" for i, name in enumerate(schema.fields, start=1)
    )
    parent_flags = ", ".join(
        f"coalesce(json_type(record, '$.{name}') = 'OBJECT', false) AS has_{name}"
        for name in schema.parents
    )
    casts = {
        name: _cast_sql(f"t.{name}", schema.fields[name])
        for name in schema.typed_fields()
    }
    malformed_checks = ", ".join(
        f"CASE WHEN t.{name} IS NOT NULL AND ({expr}) IS NULL THEN '{name}' END"
        for name, expr in casts.items()
    )
    is_missing_client = "NOT has_client" if schema.required_parents else "false"
    return f"""(
        SELECT *, CASE WHEN reason = 'malformed_value' THEN first_malformed END AS bad_field
        FROM (
            SELECT * REPLACE ({", ".join(f"{expr} AS {name}" for name, expr in casts.items())}),
                   list_min([{malformed_checks}]) AS first_malformed,
                   CASE WHEN coalesce(id, '') = '' THEN 'missing_id'
                        WHEN {is_missing_client} THEN 'missing_client'
                        WHEN first_malformed IS NOT NULL THEN 'malformed_value' END AS reason
            FROM (
                SELECT page_id, record_no, {raw_cols}, {parent_flags}
                FROM (SELECT *, json_extract_string(record, [{paths}]) AS texts
                      FROM (SELECT page_id, generate_subscripts(records, 1)::INT AS record_no,
                                   unnest(records) AS record
                            FROM {PAGES} WHERE crm_object = '{schema.crm_object}'))
            ) t
        )
    )"""


INTAKE_RECORDS = _build_records_sql(INTAKE)
MATTER_RECORDS = _build_records_sql(MATTER)
BRIDGE_RECORDS = _build_records_sql(BRIDGE)


def latest_per_key(records: str, key: str = "id") -> str:
    return f"""(FROM {records}
                QUALIFY row_number() OVER (PARTITION BY {key}
                                           ORDER BY page_id DESC, record_no DESC) = 1)"""


def earliest_per_key(records: str, key: str = "id") -> str:
    return f"""(FROM {records}
                QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY page_id, record_no) = 1)"""
