"""Match records that belong to the same client or household."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.parsing import parse_date
from caseload.functions.text import name_key
from caseload.identity.records import (
    MATTER,
    MAX_CONTACT_HOLDERS,
    PERSON,
    SUBMISSION,
    build_client_records,
    cluster_records,
    token,
)
from caseload.operators.near_matches import near_matches
from caseload.sources.warehouse import Warehouse


def client_identity_clusters(
    spark: SparkSession, data_dir: str, *, max_holders: int = MAX_CONTACT_HOLDERS
) -> DataFrame:
    """Cluster submissions, legacy contacts and matters transitively by phone, email and person id.

    A phone or email that appears on more than ``max_holders`` records is too common to identify
    a client and is excluded from matching.
    """
    records = build_client_records(
        Warehouse(spark, data_dir), [SUBMISSION, PERSON, MATTER]
    )
    match_keys = [
        token("phone", "phone", max_holders=max_holders),
        token("email", "email", max_holders=max_holders),
        token("person", "person_ref", owner=PERSON),
    ]
    return cluster_records(records, match_keys)


def fuzzy_client_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match matters to legacy contacts on birth date and a name edit distance of at most two."""
    tables = Warehouse(spark, data_dir)
    return match_clients(tables["matters"], tables["people"])


def match_clients(matters: DataFrame, people: DataFrame) -> DataFrame:
    """Fuzzy-match distinct names within each birth date, then join back to the source records."""
    clients = matters.select(
        F.col("id").alias("matter_id"),
        "client_legacy_id",
        F.col("client_dob").alias("birth_date"),
        name_key("client_full_name").alias("name"),
    )
    contacts = people.select(
        F.col("id").alias("person_id"),
        parse_date("date_of_birth").alias("birth_date"),
        name_key("full_name").alias("name"),
    )
    is_linked = F.col("client_legacy_id").eqNullSafe(F.col("person_id").cast("string"))
    return (
        near_matches(clients, contacts, ["birth_date"], "name")
        .join(
            clients.withColumnRenamed("name", "left_text"), ["birth_date", "left_text"]
        )
        .join(
            contacts.withColumnRenamed("name", "right_text"),
            ["birth_date", "right_text"],
        )
        .select("matter_id", "person_id", "distance", is_linked.alias("already_linked"))
    )
