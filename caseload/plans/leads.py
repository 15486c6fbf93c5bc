"""Leads: web forms, and the screenings, editor reviews and decisions that follow them."""

from datetime import UTC

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions.dates import utc_time
from caseload.functions.rules import resolve_submission_id
from caseload.functions.text import join_strict, strip_checksum
from caseload.operators.joins import join_lookup
from caseload.operators.picks import first_per_key
from caseload.operators.unions import union_by_name
from caseload.settings import ReportSettings

SCREENING = "screening"
EDITOR = "editor"
DECISION = "decision"
# Screening result code for a qualified lead.
QUALIFIED = 1


def form_started_at() -> Column:
    """Return the web form's start time, falling back to its completion time."""
    return F.coalesce("initial_submission_date", "form_filled_date")


def is_contract(settings: ReportSettings) -> Column:
    """Return whether a decision has one of the configured contract statuses."""
    return F.col("status_id").isin(list(settings.contract_statuses))


def is_qualified() -> Column:
    """Return whether a screening qualified the lead."""
    return F.col("intake_result_id") == QUALIFIED


def lead_forms(submissions: DataFrame) -> DataFrame:
    """Return one form per ``submission_id``. After a left join, ``form_id`` indicates a match."""
    return submissions.select(
        F.col("id").alias("submission_id"),
        F.col("id").alias("form_id"),
        join_strict(" ", "first_name", "last_name").alias("form_name"),
        F.col("email").alias("form_email"),
        F.col("phone_number").alias("form_phone"),
        F.col("person_id").alias("form_person_id"),
        F.col("residence_country").alias("form_country"),
        F.col("portal_link").alias("form_portal_link"),
        F.col("marketing_source").alias("form_source"),
        form_started_at().alias("intake_filled_date"),
    )


def screenings(lead_reviews: DataFrame) -> DataFrame:
    """Filter lead reviews to screening calls."""
    return lead_reviews.filter(F.col("stage") == SCREENING)


def qualified_screenings(lead_reviews: DataFrame) -> DataFrame:
    """Return the screenings that qualified a lead. A lead may have several."""
    return (
        screenings(lead_reviews)
        .filter(is_qualified())
        .select(
            "submission_id",
            F.col("id").alias("screening_id"),
            F.col("time_stamp").alias("intake_disposition_date"),
            "appointment_date",
            "screener_owner",
            "call_type",
        )
    )


def first_qualified_screenings(lead_reviews: DataFrame) -> DataFrame:
    """Return the qualified screening with the lowest id for each lead."""
    return first_per_key(
        qualified_screenings(lead_reviews), ["submission_id"], ["screening_id"]
    )


def final_decisions(decisions: DataFrame) -> DataFrame:
    """Return the highest-id decision per non-null ``submission_id``, even if another is newer."""
    lead_decisions = decisions.filter(F.isnotnull("submission_id"))
    return first_per_key(lead_decisions, ["submission_id"], [F.desc("id")])


def legacy_period_decisions(
    decisions: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Return the final decisions made in the legacy sales system's reporting period.

    A superseded decision is excluded even if its replacement is outside the period. Decisions with
    a null ``submission_id`` form one group. Only ids are read for decisions outside the period.
    """
    period = (settings.legacy_sales_from, settings.legacy_sales_to)
    start, end = (bound.replace(tzinfo=bound.tzinfo or UTC) for bound in period)
    final_ids = (
        decisions.groupBy("submission_id").agg(F.max("id").alias("id")).select("id")
    )
    period_decisions = decisions.filter(F.col("decided_at").between(start, end))
    return period_decisions.join(final_ids, "id", "left_semi")


def latest_steps(lead_reviews: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the id and timestamp of each stage's highest-id step per ``submission_id``.

    Uses a single shuffle. ``last_activity_at`` is the latest time of any step, regardless of id.
    """
    steps = union_by_name(
        lead_reviews.filter(F.col("stage").isin(SCREENING, EDITOR)).select(
            "submission_id", "stage", "id", "time_stamp"
        ),
        decisions.select(
            "submission_id",
            F.lit(DECISION).alias("stage"),
            "id",
            utc_time("decided_at").alias("time_stamp"),
            "status_id",
        ),
    )
    screening_id, editor_review_id, decision_id = (
        F.when(F.col("stage") == stage, F.col("id"))
        for stage in (SCREENING, EDITOR, DECISION)
    )
    return steps.groupBy("submission_id").agg(
        F.max(screening_id).alias("screening_id"),
        F.max_by("time_stamp", screening_id).alias("screening_at"),
        F.max(editor_review_id).alias("editor_review_id"),
        F.max_by("time_stamp", editor_review_id).alias("editor_review_at"),
        F.max(decision_id).alias("decision_id"),
        F.max_by("time_stamp", decision_id).alias("decision_at"),
        F.max_by("status_id", decision_id).alias("status_id"),
        F.max("time_stamp").alias("last_activity_at"),
    )


def first_form_per_phone(submissions: DataFrame) -> DataFrame:
    """Return the lowest-id form and the form count (``candidates``) per raw phone number."""
    form = F.struct("submission_id", "form_portal_link", "intake_filled_date")
    return (
        lead_forms(submissions)
        .groupBy(F.col("form_phone").alias("phone"))
        .agg(F.count("*").alias("candidates"), F.min(form).alias("form"))
        .select("phone", "candidates", "form.*")
    )


def earliest_form_per_intake_id(submissions: DataFrame) -> DataFrame:
    """Return the earliest submission per raw ``crm_intake_id``, in long or short format."""
    linked = submissions.filter(F.isnotnull("crm_intake_id"))
    return first_per_key(linked, ["crm_intake_id"], ["form_filled_date", "id"])


def with_form_matches(
    intakes: DataFrame, submissions: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Join forms on both the short and long ``intake_id``, and resolve which one to report.

    ``form_source`` is the marketing source of the short-id match only.
    """
    earliest_forms = earliest_form_per_intake_id(submissions)
    by_short_id = earliest_forms.selectExpr(
        "crm_intake_id AS short_id",
        "id AS short_match_id",
        "marketing_source AS form_source",
    )
    by_long_id = earliest_forms.selectExpr(
        "crm_intake_id AS intake_id", "id AS long_match_id"
    )
    resolved_id = resolve_submission_id(
        "short_match_id", "long_match_id", settings.placeholder_submission_id
    )
    intakes = intakes.withColumn("short_id", strip_checksum("intake_id"))
    return (
        join_lookup(
            intakes, by_short_id, "short_id", row_id="intake_id", count_keys=False
        )
        .join(by_long_id, "intake_id", "left")
        .withColumn("submission_id", resolved_id)
    )
