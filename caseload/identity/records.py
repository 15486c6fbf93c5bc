"""Conform client records from all source systems to one schema and cluster them by match key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions import ColumnOrName, as_column
from caseload.functions.text import crm_key, email_key, join_strict, phone_key
from caseload.operators.components import connected_components
from caseload.operators.joins import join_lookup
from caseload.operators.unions import conform_to_schema, union_by_name
from caseload.plans.cases import person_profiles
from caseload.settings import REPORT_DEFAULTS
from caseload.sources.schemas import DATE, TEXT, TIMESTAMP
from caseload.sources.scratch import materialize
from caseload.sources.warehouse import Tables

SUBMISSION = "submission"
PERSON = "person"
MATTER = "matter"
INTAKE = "intake"

# A phone or email on more records than this is treated as a placeholder or shared contact.
MAX_CONTACT_HOLDERS = 20

_RECORD_SCHEMA = {
    "id": TEXT,
    "full_name": TEXT,
    "phone": TEXT,
    "email": TEXT,
    "birth_date": DATE,
    "address": TEXT,
    "recorded_at": TIMESTAMP,
    # The record's own id, or foreign keys to related records.
    "person_ref": TEXT,
    "matter_ref": TEXT,
    "intake_ref": TEXT,
    "account_number": TEXT,
}


def build_client_records(tables: Tables, kinds: Sequence[str]) -> DataFrame:
    """Union the records of the given kinds, keyed by ``node``, with normalized phone and email."""
    readers = {
        SUBMISSION: _submission_records,
        PERSON: _person_records,
        MATTER: _matter_records,
        INTAKE: _intake_records,
    }
    records = union_by_name(
        *(readers[kind](tables).withColumn("kind", F.lit(kind)) for kind in kinds)
    )
    return records.withColumns(
        {
            "node": join_strict(":", "kind", "id"),
            "phone": phone_key("phone"),
            "email": email_key("email"),
        }
    )


def token(
    label: str,
    *parts: ColumnOrName,
    owner: str | None = None,
    max_holders: int | None = None
) -> Column:
    """Build a match key that links the records sharing it. The key is ignored if any part is null.

    With ``owner``, the key applies only if a record of that kind has it, so orphaned foreign keys
    create no links. With ``max_holders``, it is ignored if more than that many records share it.
    """
    string_parts = (as_column(part).cast("string") for part in parts)
    return F.struct(
        join_strict("|", F.lit(label), *string_parts).alias("token"),
        (F.lit(True) if owner is None else F.col("kind") == owner).alias("is_owner"),
        F.lit(max_holders).cast("bigint").alias("max_holders"),
    )


def cluster_records(records: DataFrame, match_keys: Sequence[Column]) -> DataFrame:
    """Cluster records transitively by match key.

    Return each ``node`` with its ``cluster_id`` (the cluster's minimum node) and ``cluster_size``.
    """
    # The graph uses numeric vertex ids. They are nondeterministic, so materialize them once.
    nodes = materialize(
        records.select(
            "node",
            F.monotonically_increasing_id().alias("vertex"),
            F.array(*match_keys).alias("tokens"),
        )
    )
    vertex_keys = nodes.select("vertex", F.inline("tokens")).filter(
        F.isnotnull("token")
    )
    hubs = (
        vertex_keys.groupBy("token", "max_holders")
        .agg(
            F.min("vertex").alias("hub"),
            F.count("*").alias("holders"),
            F.bool_or("is_owner").alias("has_owner"),
        )
        .filter("has_owner AND holders BETWEEN 2 AND coalesce(max_holders, holders)")
        .select("token", "hub")
    )
    # Linking each vertex to one hub per key gives the same components as linking every pair.
    edges = join_lookup(vertex_keys, hubs, "token", row_id="vertex", how="inner")
    components = connected_components(edges.selectExpr("vertex AS a", "hub AS b"))

    members = materialize(
        nodes.join(components, "vertex", "left").select(
            "node", F.coalesce("component", "vertex").alias("component")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return join_lookup(members, clusters, "component", row_id="node").drop("component")


def _conform_records(df: DataFrame, **source_cols: ColumnOrName) -> DataFrame:
    return conform_to_schema(
        df,
        _RECORD_SCHEMA,
        **{**dict.fromkeys(_RECORD_SCHEMA), "id": "id", **source_cols}
    )


def _submission_records(tables: Tables) -> DataFrame:
    address = join_strict(", ", "street_address", "city", "state", "zip_code")
    return _conform_records(
        tables["submissions"],
        full_name=join_strict(" ", "first_name", "last_name"),
        phone="phone_number",
        email="email",
        address=F.when(F.col("street_address") != F.col("city"), address),
        recorded_at="form_filled_date",
        person_ref="person_id",
        intake_ref=crm_key("crm_intake_id"),
    )


def _person_records(tables: Tables) -> DataFrame:
    return _conform_records(
        person_profiles(tables["people"], REPORT_DEFAULTS),
        id="person_id",
        full_name="full_name",
        phone="phone",
        email="email",
        birth_date="birth_date",
        address="address",
        person_ref="person_id",
    )


def _matter_records(tables: Tables) -> DataFrame:
    return _conform_records(
        tables["matters"],
        full_name="client_full_name",
        phone="client_phone_number",
        email="client_email",
        birth_date="client_dob",
        address="client_address",
        recorded_at="created_timestamp",
        person_ref="client_legacy_id",
        matter_ref="id",
        account_number="client_account_number",
    )


def _intake_records(tables: Tables) -> DataFrame:
    return _conform_records(
        tables["intakes"],
        full_name="client_name",
        phone="client_phone",
        email="client_email",
        recorded_at="created_date",
        matter_ref="matter_id",
        intake_ref=crm_key("id"),
    )
