"""Cases from the legacy case system, with their clients, statuses and paralegals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions.dates import EPOCH, age_years, utc_literal
from caseload.functions.parsing import json_id, parse_date
from caseload.functions.text import join_strict, record_url, trim_dashes
from caseload.operators.joins import join_codes, join_lookup
from caseload.operators.picks import first_per_key, nulls_last
from caseload.plans.codes import code_list
from caseload.plans.leads import form_started_at
from caseload.settings import ReportSettings

OPEN = "OPEN"
FILE_REVIEW_TASK = "New File Review"
LAWYER = "LAWYER"


def case_facts(legacy_cases: DataFrame) -> DataFrame:
    """Return one row per case, with ``case_number`` as the join key to contracts.

    ``client_ref`` is the person id referenced by the case, which may have no matching person.
    ``case_status`` is the stored status, and ``current_status`` is derived from the timeline.
    """
    cases = legacy_cases.select(
        F.col("id").alias("case_id"),
        F.col("case_number").alias("case_name"),
        F.col("case_number_identifier").alias("identifier"),
        trim_dashes("case_number_identifier").alias("case_number"),
        F.col("created_at").alias("case_created_at"),
        json_id("client", "id").alias("client_ref"),
        "case_status",
        F.array_min(F.transform("timeline", newest_first))["entry"].alias(
            "newest_entry"
        ),
    )
    return cases.withColumn(
        "current_status", F.coalesce("newest_entry.activity", "case_status")
    )


def case_numbers(legacy_cases: DataFrame) -> DataFrame:
    """Select only the ``case_number`` of each case."""
    return legacy_cases.select(
        trim_dashes("case_number_identifier").alias("case_number")
    )


def newest_first(entry: Column) -> Column:
    """Wrap a timeline ``entry`` in a sort key: timestamp descending (nulls first), then activity."""
    negated_timestamp = utc_literal(EPOCH) - entry["instant"]
    return F.struct(
        negated_timestamp.alias("age"),
        nulls_last(entry["activity"]),
        entry.alias("entry"),
    )


def earliest_per_identifier(cases: DataFrame) -> DataFrame:
    """Deduplicate cases, keeping the earliest for each non-null identifier.

    Identifiers that differ only in leading or trailing dashes are treated as distinct here, even
    though they share a ``case_number``.
    """
    cases_with_identifier = cases.filter(F.isnotnull("identifier"))
    return first_per_key(
        cases_with_identifier, ["identifier"], ["case_created_at", "case_id"]
    )


def person_profiles(people: DataFrame, settings: ReportSettings) -> DataFrame:
    """Return one row per person, keyed by ``client_ref``, with the attributes used in reports."""
    address = join_strict(
        ", ", "address_line_mailing", "city_mailing", "state_mailing", "zip_mailing"
    )
    return people.select(
        F.col("id").alias("client_ref"),
        F.col("id").alias("person_id"),
        "full_name",
        F.col("email_or_alt_email").alias("email"),
        "phone",
        parse_date("date_of_birth").alias("birth_date"),
        F.col("country_birth").alias("birth_country"),
        F.col("country_mailing").alias("residence_country"),
        address.alias("address"),
        "zip_mailing",
        record_url(settings.portal_person_url, "id").alias("portal_link"),
        F.array_min("contract_numbers").alias("contract_number"),
    ).withColumn("age", age_years("birth_date", settings.as_of))


def with_clients(cases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join each case to its client's profile from :func:`person_profiles`."""
    return join_lookup(cases, profiles, "client_ref", row_id="case_id")


def first_form_per_person(submissions: DataFrame) -> DataFrame:
    """Return the lowest-id form and, independently, the earliest form date per ``client_ref``."""
    form = F.struct("id", "form_filled_date", form_started_at().alias("started_at"))
    return submissions.groupBy(F.col("person_id").alias("client_ref")).agg(
        F.min(form).alias("first_form"),
        F.min("form_filled_date").alias("earliest_form_date"),
    )


def with_clients_and_first_forms(
    cases: DataFrame, profiles: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Add each case's client, and the client's first form if filled at or before case creation.

    If the first form was filled later, there is no fallback to another form.
    """
    clients = profiles.join(first_form_per_person(submissions), "client_ref", "left")
    form_precedes_case = F.col("first_form.form_filled_date") <= F.col(
        "case_created_at"
    )
    return with_clients(cases, clients).withColumns(
        {
            "submission_id": F.when(form_precedes_case, F.col("first_form.id")),
            "intake_filled_date": F.when(
                form_precedes_case, F.col("first_form.started_at")
            ),
        }
    )


def case_tasks(legacy_cases: DataFrame) -> DataFrame:
    """Explode ``tasks`` into one row per task, with its ``case_id``."""
    return legacy_cases.select(F.col("id").alias("case_id"), F.inline("tasks"))


def file_reviews(
    legacy_cases: DataFrame, lookups: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Return new-file review tasks assigned to known staff, excluding lawyers and system accounts."""
    staff = code_list(
        lookups, "task_staff", "user_type", assigned_to="code", paralegal_name="name"
    )
    eligible_staff = staff.filter(
        (F.col("user_type") != LAWYER)
        & ~F.col("assigned_to").isin(list(settings.system_accounts))
    )
    reviews = case_tasks(legacy_cases).filter(F.col("name") == FILE_REVIEW_TASK)
    return join_codes(reviews, eligible_staff, "assigned_to", "inner").select(
        "case_id",
        F.col("assigned_to").alias("paralegal_code"),
        "paralegal_name",
        "completed_at",
    )


def paralegals(
    legacy_cases: DataFrame, lookups: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Return the earliest completed review for each case that appears in :func:`file_reviews`."""
    order_by = ["completed_at", "paralegal_name", "paralegal_code"]
    return first_per_key(
        file_reviews(legacy_cases, lookups, settings), ["case_id"], order_by
    )
