"""Marketing attribution for signed matters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.money import null_to_zero
from caseload.functions.text import valid_phone_key
from caseload.operators.joins import join_lookup
from caseload.operators.running import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from caseload.operators.skew import HotKeys
from caseload.operators.unions import union_by_name
from caseload.sources.warehouse import Warehouse


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each matter to the latest web form submitted at or before its creation.

    Forms are matched on the client's phone number. ``touches`` counts all matching forms, and
    ``first_source`` is the marketing source of the earliest one.
    """
    tables = Warehouse(spark, data_dir)
    return attribute_matters(tables["matters"], tables["submissions"])


def attribute_matters(matters: DataFrame, submissions: DataFrame) -> DataFrame:
    """As-of join matters to forms, using running aggregates per phone to avoid join fan-out."""
    matters = matters.select(
        F.col("id").alias("matter_id"),
        valid_phone_key("client_phone_number").alias("phone"),
        F.col("created_timestamp").alias("time"),
    )
    forms = submissions.select(
        valid_phone_key("phone_number").alias("phone"),
        F.col("form_filled_date").alias("time"),
        F.struct("form_filled_date", "id", "marketing_source").alias("form"),
    )
    events = union_by_name(forms, matters)
    valid_events = events.filter("phone IS NOT NULL AND time IS NOT NULL")
    timeline = valid_events.groupBy("phone", "time").agg(
        F.count("form").alias("forms"),
        F.min("form").alias("earliest"),
        F.max("form").alias("latest"),
        F.count("matter_id").alias("matters"),
    )
    aggs = {
        "touches": running_sum("forms"),
        "first_touch": running_min("earliest"),
        "last_touch": running_max("latest"),
    }
    history = with_running_aggregates(
        timeline, ["phone"], "time", aggs, hot=HotKeys(events, "phone")
    )
    return join_lookup(
        matters, history.filter("matters > 0"), ["phone", "time"], row_id="matter_id"
    ).select(
        "matter_id",
        null_to_zero("touches").alias("touches"),
        F.col("last_touch.id").alias("submission_id"),
        "last_touch.form_filled_date",
        "last_touch.marketing_source",
        F.col("first_touch.marketing_source").alias("first_source"),
    )
