"""Build one master record per client, with an id that is stable across runs."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.rules import map_values
from caseload.functions.text import (
    PLACEHOLDER_PHONE,
    blank_to_null,
    name_key,
    strip_accents,
)
from caseload.identity.records import (
    INTAKE,
    MATTER,
    MAX_CONTACT_HOLDERS,
    PERSON,
    SUBMISSION,
    build_client_records,
    cluster_records,
    token,
)
from caseload.operators.joins import join_lookup
from caseload.operators.picks import first_per_key
from caseload.operators.skew import HotKeys
from caseload.sources.scratch import materialize
from caseload.sources.snapshots import next_version
from caseload.sources.warehouse import Warehouse

MASTERS_TABLE = "client_masters"
MEMBERS_TABLE = "client_master_members"
REDIRECTS_TABLE = "client_master_redirects"

# Entered by staff when the birth date is unknown.
PLACEHOLDER_BIRTH_DATE = date(1970, 1, 1)

CONTACTS = ("phone", "email")

# Record kinds from least to most trusted. Staff verify a client's details at signing.
SOURCE_PRIORITY = (SUBMISSION, INTAKE, PERSON, MATTER)


def client_master_records(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish and return ``client_masters``, with each client's id and best available attributes.

    ``client_master_members`` maps each source record to its master, so the next run with the same
    ``target_dir`` can reuse the ids. When masters are merged, ``client_master_redirects`` maps
    each retired id to the surviving id.
    """
    warehouse = Warehouse.for_writing(spark, data_dir, target_dir)
    records = build_client_records(warehouse, SOURCE_PRIORITY).withColumns(
        {
            "phone": F.nullif("phone", F.lit(PLACEHOLDER_PHONE)),
            "birth_date": F.nullif("birth_date", F.lit(PLACEHOLDER_BIRTH_DATE)),
        }
    )
    records = materialize(with_contact_counts(records))
    clusters = cluster_records(records, identity_match_keys()).select(
        "node", "cluster_id"
    )

    members_table = warehouse.table(MEMBERS_TABLE)
    last_run = members_table.current()
    # The version prefix prevents collisions with ids previously assigned to the same cluster.
    new_id = F.concat(
        F.lit(f"{next_version(last_run)}-"), F.sha2("cluster_id", 256).substr(1, 24)
    )
    if last_run is None:
        members = clusters.select("node", new_id.alias("master_id"))
    else:
        successors = materialize(
            find_successor_clusters(members_table.read(last_run), clusters)
        )
        surviving_ids = first_per_key(
            successors, ["cluster_id"], [F.desc("records"), "master_id"]
        )
        members = join_lookup(
            clusters, surviving_ids, "cluster_id", row_id="node"
        ).select("node", F.coalesce("master_id", new_id).alias("master_id"))
        _publish_redirects(warehouse, successors, surviving_ids)

    # Commit the members table last, because the next run uses it as its starting state.
    staged = members_table.stage(members)
    masters = select_master_attributes(records.join(members_table.read(staged), "node"))
    masters = warehouse.table(MASTERS_TABLE).publish(masters)
    members_table.commit(staged)
    return masters


def with_contact_counts(records: DataFrame) -> DataFrame:
    """Add the record count and distinct name count for each ``phone`` and ``email`` value."""
    result = records
    for contact in CONTACTS:
        counts = records.groupBy(contact).agg(
            F.count("*").alias(f"{contact}_holders"),
            F.count_distinct(_normalized_name()).alias(f"{contact}_names"),
        )
        result = join_lookup(
            result, counts, contact, row_id="node", hot=HotKeys(records, contact)
        )
    return result


def _null_if_common(contact: str, count_suffix: str) -> Column:
    return F.when(
        F.col(f"{contact}_{count_suffix}") <= MAX_CONTACT_HOLDERS, F.col(contact)
    )


def _normalized_name() -> Column:
    return strip_accents(name_key("full_name"))


def identity_match_keys() -> list[Column]:
    """Return the match keys: cross-system ids, and name combined with phone, email or birth date.

    A phone or email alone is not enough, because relatives share them. One that appears under too
    many distinct names is treated as a placeholder or shared contact and excluded from matching.
    """
    name = _normalized_name()
    return [
        token("person", "person_ref", owner=PERSON),
        token("matter", "matter_ref", owner=MATTER),
        token("intake", "intake_ref", owner=INTAKE),
        token("account", blank_to_null("account_number")),
        *(
            token(contact, _null_if_common(contact, "names"), name)
            for contact in CONTACTS
        ),
        token("born", "birth_date", name),
    ]


def find_successor_clusters(
    previous_members: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Map each previous ``master_id`` to the cluster with the largest share of its records.

    When a master is split, the largest part is its successor and the others get new ids.
    """
    overlaps = (
        previous_members.join(clusters, "node")
        .groupBy("master_id", "cluster_id")
        .agg(F.count("*").alias("records"))
    )
    return first_per_key(overlaps, ["master_id"], [F.desc("records"), "cluster_id"])


def select_master_attributes(records: DataFrame) -> DataFrame:
    """Select each attribute's non-null value per ``master_id`` by source priority, then recency.

    Phones and emails that appear on too many records are not attributed to the client.
    """
    source_rank = map_values(
        "kind", {kind: rank for rank, kind in enumerate(SOURCE_PRIORITY)}
    )
    sort_key = F.struct(source_rank, "recorded_at", "node")
    attributes = {
        "full_name": blank_to_null(F.trim("full_name")),
        "birth_date": F.col("birth_date"),
        **{contact: _null_if_common(contact, "holders") for contact in CONTACTS},
        "address": blank_to_null(F.trim("address")),
        "account_number": blank_to_null("account_number"),
    }
    return records.groupBy("master_id").agg(
        *(
            F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
            for name, value in attributes.items()
        ),
        *(
            F.count_if(F.col("kind") == kind).alias(f"{kind}_count")
            for kind in SOURCE_PRIORITY
        ),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
    )


def _publish_redirects(
    warehouse: Warehouse, successors: DataFrame, surviving_ids: DataFrame
) -> None:
    """Add redirects for ids retired in this run, and update existing redirects that target them."""
    successor_ids = surviving_ids.selectExpr("cluster_id", "master_id AS successor_id")
    retired_ids = (
        join_lookup(successors, successor_ids, "cluster_id", row_id="master_id")
        .filter("master_id <> successor_id")
        .select("master_id", "successor_id")
    )
    redirects = retired_ids.toDF("retired_id", "master_id")
    table = warehouse.table(REDIRECTS_TABLE)
    if table.current():
        existing = join_lookup(
            table.read(), retired_ids, "master_id", row_id="retired_id"
        ).select(
            "retired_id", F.coalesce("successor_id", "master_id").alias("master_id")
        )
        # Upsert, because a run that failed after this step has already written the same ids.
        redirects = existing.join(redirects, "retired_id", "left_anti").unionByName(
            redirects
        )
    table.publish(redirects)
