"""Parse CRM export pages, ``{"totalSize": n, "records": [...]}``, into flat, typed records.

Every field is declared as a string in the nested JSON schema and cast afterwards, so a malformed
value invalidates only its own record and the offending field can be reported.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from caseload.functions import ColumnOrName, parsing
from caseload.functions.money import MONEY
from caseload.functions.rules import classify
from caseload.functions.text import blank_to_null
from caseload.operators.picks import first_per_key
from caseload.sources.schemas import (
    DATE,
    BOOLEAN,
    INT,
    INTAKES,
    MATTERS,
    TEXT,
    TIMESTAMP,
    Schema,
)

UNREADABLE_PAGE = "unreadable_page"

_PARSERS = {
    MONEY: parsing.parse_amount,
    INT: parsing.parse_int,
    BOOLEAN: parsing.parse_boolean,
    DATE: parsing.parse_date,
    TIMESTAMP: parsing.parse_instant,
}


@dataclass(frozen=True)
class RecordSchema:
    """Record schema for one CRM object."""

    crm_object: str
    # All fields, whether top-level or nested in a parent record.
    fields: Schema
    # Maps each nullable parent record to its nested fields.
    parents: Mapping[str, Sequence[str]]
    required_parents: Sequence[str] = ()
    # JSON key overrides for fields and parents that are named differently in the export.
    json_keys: Mapping[str, str] = field(default_factory=dict)

    def only(self, *names: str) -> Self:
        """Prune the schema to ``id`` and the given fields. Others are not read or validated."""
        fields = {name: self.fields[name] for name in ("id", *names)}
        parents = {
            parent: selected_fields
            for parent, nested_fields in self.parents.items()
            if (selected_fields := [name for name in nested_fields if name in fields])
        }
        return replace(self, fields=fields, parents=parents, required_parents=())

    def typed_fields(self) -> list[str]:
        """Return the sorted names of the non-string fields, the only ones that can be malformed."""
        return sorted(name for name, dtype in self.fields.items() if dtype != TEXT)

    def checked_part(self) -> Self:
        """Return the minimal schema needed to validate a record."""
        parent_check_fields = (
            self.parents[parent][0] for parent in self.required_parents
        )
        pruned_schema = self.only(*self.typed_fields(), *parent_check_fields)
        return replace(pruned_schema, required_parents=self.required_parents)

    def path(self, name: str) -> list[str]:
        """Return the JSON path to a field or parent as a list of keys."""
        parent_path = [
            parent for parent, fields in self.parents.items() if name in fields
        ]
        return [
            self.json_keys.get(segment, segment) for segment in (*parent_path, name)
        ]

    def json_schema(self) -> StructType:
        """Build the nested JSON schema of a record, with every field typed as a string."""

        def build_struct(names: Sequence[str]) -> StructType:
            return StructType(
                [StructField(self.path(name)[-1], StringType()) for name in names]
            )

        schema = build_struct(
            [name for name in self.fields if len(self.path(name)) == 1]
        )
        for parent, nested_fields in self.parents.items():
            schema.add(*self.path(parent), build_struct(nested_fields))
        return schema


# Columns of the matter table that exist only in the warehouse.
LOCAL_MATTER_COLUMNS = ("iolta_deposits_total", "sub_directory", "client_zip_code")

INTAKE = RecordSchema(
    "intake",
    fields={
        **INTAKES,
        "qa_id": TEXT,
        "specialist_id": TEXT,
        "billing_street": TEXT,
        "billing_city": TEXT,
        "billing_state": TEXT,
        "billing_postal_code": TEXT,
    },
    parents={
        "created_by": ["created_by_email"],
        "qa": ["consulta_qa_email", "consulta_qa_name"],
        "client": ["client_email", "client_billing_postal_code"],
        "specialist": ["strategy_specialist_email", "strategy_specialist_name"],
        "matter": ["matter_total_contract_amount"],
        "modified_by": ["last_modified_by_name"],
        "referrer": ["referred_by_name", "referred_by_client_number"],
    },
)

MATTER = RecordSchema(
    "matter",
    fields={
        name: dtype
        for name, dtype in MATTERS.items()
        if name not in LOCAL_MATTER_COLUMNS
    },
    parents={
        "client": [
            "client_legacy_id",
            "client_account_number",
            "client_dob",
            "client_phone_number",
            "client_email",
            "client_address",
            "client_birth_country",
            "client_residence_country",
        ],
        "intake": [
            "intake_name",
            "intake_signed_date",
            "strategy_specialist",
            "contract_coordinator",
            "initial_deposit_total",
            "initial_deposit_paid",
            "consulta_scheduled_date",
            "marketing_source",
        ],
    },
    required_parents=["client"],
)

# A bridge record links a web form submission to an intake.
BRIDGE = RecordSchema(
    "bridge",
    fields={
        "id": TEXT,
        "submission_id": TEXT,
        "intake_id": TEXT,
        "created_date": TIMESTAMP,
        "account_id": TEXT,
    },
    parents={"intake": ["account_id"]},
)

RECORD_SCHEMAS = (INTAKE, MATTER, BRIDGE)


def export_position() -> Column:
    """Return the sort key for export order. Later records supersede earlier ones."""
    return F.struct("page_id", "record_no")


def parse_page(record_type: DataType, body: ColumnOrName = "body") -> Column:
    """Parse a page body into a struct. ``records`` is null if the page is unreadable."""
    page_schema = (
        StructType()
        .add("totalSize", StringType())
        .add("records", ArrayType(record_type))
    )
    return parsing.parse_json_object(body, page_schema)


def explode_records(
    pages: DataFrame, schema: RecordSchema, keep_json: bool = False
) -> DataFrame:
    """Explode a CRM object's pages into one row per record.

    Returns ``page_id``, ``record_no`` (1-based) and ``record``, plus ``file`` if the input has it.
    An unreadable page produces one row with ``record_no`` 0. ``keep_json`` adds ``raw_json``, the
    text of the record or unreadable page, at the cost of parsing twice. A record's raw JSON
    preserves its keys and numbers as written, but not the whitespace between tokens.
    """
    json_schema = schema.json_schema()
    if keep_json:
        page = parse_page(
            StringType(), parsing.quote_json_numbers("body", parsing.NUMBER_MARKER)
        )
    else:
        page = parse_page(json_schema, parsing.preserve_number_precision("body"))
    pages = pages.filter(F.col("crm_object") == schema.crm_object)
    pages = pages.withColumn("records", page["records"])
    # Null out readable page bodies before exploding to avoid copying them into every record.
    is_corrupt = F.col("records").isNull()
    pages = pages.withColumns(
        {"unreadable": is_corrupt, "body": F.when(is_corrupt, F.col("body"))}
    )
    records = (
        pages.select("*", F.posexplode_outer("records").alias("index", "record"))
        .filter(F.col("unreadable") | F.col("index").isNotNull())
        .withColumn("record_no", F.coalesce(F.col("index") + 1, F.lit(0)))
    )
    if not keep_json:
        return records.select(*_place(pages), "record")
    records = records.withColumn("json", parsing.unquote_json_numbers("record"))
    record = F.from_json(
        parsing.preserve_number_precision("json"), json_schema, parsing.STRICT_JSON
    )
    return records.select(
        *_place(pages),
        record.alias("record"),
        F.coalesce("body", "json").alias("raw_json"),
    )


def read_records(
    pages: DataFrame, schema: RecordSchema, keep_json: bool = False
) -> DataFrame:
    """Flatten, cast and validate the output of :func:`explode_records`.

    Returns one column per field, null if the value is malformed or its parent is missing, and a
    ``has_<parent>`` flag per parent. ``reason`` is the rejection reason, or null for valid rows.
    ``bad_field`` names the first malformed field in alphabetical order.
    """

    def get_column_path(name: str) -> str:
        return "record" + "".join(f".`{key}`" for key in schema.path(name))

    flattened = explode_records(pages, schema, keep_json).selectExpr(
        "* EXCEPT (record)",
        *(f"{get_column_path(name)} AS {name}" for name in schema.fields),
        *(
            f"{get_column_path(parent)} IS NOT NULL AS has_{parent}"
            for parent in schema.parents
        ),
    )
    typed_fields = schema.typed_fields()
    raw_cols = {name: f"{name}_text" for name in typed_fields}
    parsed = F.struct(
        *(_PARSERS[schema.fields[c]](raw_cols[c]).alias(c) for c in typed_fields)
    )
    # Use a generator because Spark inlines projection expressions into every downstream filter.
    records = flattened.withColumnsRenamed(raw_cols).select(
        "*", F.inline(F.array(parsed))
    )

    reject_reason = classify(
        [
            (F.col("record_no") == 0, UNREADABLE_PAGE),
            (blank_to_null("id").isNull(), "missing_id"),
            *(
                (~F.col(f"has_{name}"), f"missing_{name}")
                for name in schema.required_parents
            ),
        ]
    )
    malformed_field = classify(
        (F.isnotnull(raw_cols[c]) & F.isnull(c), c) for c in typed_fields
    )
    return (
        records.withColumn("reason", reject_reason)
        .withColumn("bad_field", F.when(F.isnull("reason"), malformed_field.cast(TEXT)))
        .withColumn("reason", F.nvl2("bad_field", F.lit("malformed_value"), "reason"))
        .drop(*raw_cols.values())
    )


def get_rejected_records(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return rejected records and pages with their source location, ID and rejection reason."""
    return records.filter(F.isnotnull("reason")).select(
        *_place(records),
        F.col("id").alias("record_id"),
        "reason",
        "bad_field",
        *extra_cols,
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that passed validation. See :func:`get_rejected_records` for the rest."""
    return records.filter(F.isnull("reason"))


def get_latest_records(records: DataFrame, key: str = "id") -> DataFrame:
    """Deduplicate by ``key``, keeping the last record in export order."""
    return first_per_key(records, [key], [export_position().desc()])


def _place(df: DataFrame) -> list[str]:
    return ["page_id", "record_no", *(["file"] if "file" in df.columns else [])]
