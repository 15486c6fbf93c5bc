"""Predict the probability that a booked consultation converts to a contract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.dates import utc_literal, utc_time
from caseload.functions.text import source_label
from caseload.models.training import predict_probability
from caseload.operators.picks import first_per_key
from caseload.plans import leads
from caseload.settings import REPORT_DEFAULTS, ReportSettings
from caseload.sources.scratch import materialize
from caseload.sources.warehouse import Tables, Warehouse

MODEL_NAME = "consultation_conversion"
TRAIN_BEFORE = datetime(2024, 5, 1)

# All features are known before the consultation takes place, which avoids target leakage.
FEATURES = ("source", "call_type", "strategist", "log_wait", "wait_known")


def predict_consultation_conversion(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    *,
    train_before: datetime = TRAIN_BEFORE,
    settings: ReportSettings = REPORT_DEFAULTS,
) -> DataFrame:
    """Train on consultations decided before ``train_before`` and score the rest."""
    warehouse = Warehouse.for_writing(spark, data_dir, target_dir)
    # Materialize so the joins run once for both training and scoring.
    consultations = materialize(consultation_features(warehouse, settings))
    is_train = F.col("decided_at") < utc_literal(train_before)
    train_df = consultations.filter(is_train)
    score_df = consultations.filter(~is_train)
    return predict_probability(
        train_df, score_df, FEATURES, "converted", warehouse, MODEL_NAME
    ).select("decision_id", "submission_id", "converted", "probability")


def consultation_features(tables: Tables, settings: ReportSettings) -> DataFrame:
    """Build ``FEATURES`` for each lead's final decision, if it has a status and a timestamp."""
    decisions = (
        leads.final_decisions(tables["decisions"])
        .filter("status_id IS NOT NULL AND decided_at IS NOT NULL")
        .select(
            F.col("id").alias("decision_id"),
            "submission_id",
            utc_time("decided_at").alias("decided_at"),
            leads.is_contract(settings).alias("converted"),
            F.col("consulted_by_id").cast("string").alias("strategist"),
            "consulta_date",
        )
    )
    latest_calls = first_per_key(
        leads.screenings(tables["lead_reviews"]),
        ["submission_id"],
        [F.isnull("call_type"), F.desc("id")],
    )
    wait_days = F.datediff(
        F.coalesce("consulta_date", F.to_date("appointment_date")),
        F.to_date(F.coalesce("intake_filled_date", "time_stamp")),
    )
    # Log-transform so that an outlier from a mistyped date does not dominate the score.
    log_wait = F.log1p(wait_days / 7)
    return (
        decisions.join(leads.lead_forms(tables["submissions"]), "submission_id", "left")
        .join(latest_calls, "submission_id", "left")
        .withColumn("source", source_label("form_source"))
        .withColumn("log_wait", F.when(wait_days >= 0, log_wait))
        .withColumn("wait_known", F.isnotnull("log_wait"))
        .select("decision_id", "submission_id", "decided_at", "converted", *FEATURES)
    )
