"""Monthly sales staff scorecards and the top reasons for lost consultations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseload.functions import rules
from caseload.functions.dates import month_start
from caseload.functions.money import total
from caseload.operators.joins import join_codes, join_lookup
from caseload.operators.picks import top_per_key
from caseload.operators.unions import union_by_name
from caseload.plans import leads
from caseload.plans.codes import code_list, with_staff_names
from caseload.plans.consultations import crm_consultations, with_lost_reasons
from caseload.settings import REPORT_DEFAULTS, ReportSettings
from caseload.sources.warehouse import Tables, Warehouse

LOST_OUTCOMES = {rules.DOES_NOT_QUALIFY: "dnq", rules.NOT_CONVERTED: "not_converted"}


def strategist_scorecard(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Compute consultations, conversions, sales value and value rank by month and specialist."""
    is_converted = F.col("status_id") == rules.CONVERTED
    rank_window = Window.partitionBy("month").orderBy(F.desc("converted_value"))
    return (
        specialist_consultations(Warehouse(spark, data_dir), settings)
        .groupBy(
            month_start("consulta_date").alias("month"),
            F.lower("work_email").alias("specialist_email"),
        )
        .agg(
            F.count("*").alias("consultations"),
            F.count_if(is_converted).alias("conversions"),
            (F.count_if(is_converted) / F.count("*")).alias("conversion_rate"),
            total(F.when(is_converted, F.col("contract_price"))).alias(
                "converted_value"
            ),
        )
        .withColumn("value_rank", F.rank().over(rank_window))
    )


def specialist_consultations(tables: Tables, settings: ReportSettings) -> DataFrame:
    """Return one row per consultation with a known date and specialist, from both sales systems."""
    emails = code_list(
        tables["lookups"], "staff", "work_email", consulted_by_id="staff_id"
    )
    lead_decisions = tables["decisions"].filter(F.isnotnull("submission_id"))
    decisions = leads.legacy_period_decisions(lead_decisions, settings)
    intakes = crm_consultations(tables["intakes"], tables["matters"], settings)
    columns = ["consulta_date", "status_id", "contract_price"]
    return union_by_name(
        join_codes(decisions, emails, "consulted_by_id").select("work_email", *columns),
        intakes.select(
            F.col("strategy_specialist_email").alias("work_email"), *columns
        ),
    ).filter("work_email IS NOT NULL AND consulta_date IS NOT NULL")


def screener_scorecard(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Count calls, qualified leads and qualified leads that signed, by screener and month."""
    tables = Warehouse(spark, data_dir)
    scores = score_screeners(tables["lead_reviews"], tables["decisions"], settings)
    return with_staff_names(
        scores, tables["lookups"], by="work_email", screener_name="screener_owner"
    ).select(
        "screener_owner",
        "month",
        "screener_name",
        "calls",
        "qualified_leads",
        "contracts",
    )


def score_screeners(
    lead_reviews: DataFrame, decisions: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Aggregate screener metrics, counting each qualified lead once per screener and month."""
    qualified_lead_id = F.when(leads.is_qualified(), F.col("submission_id"))
    calls = (
        leads.screenings(lead_reviews)
        .filter("screener_owner IS NOT NULL AND time_stamp IS NOT NULL")
        .groupBy(
            "screener_owner",
            month_start("time_stamp").alias("month"),
            qualified_lead_id.alias("submission_id"),
        )
        .agg(F.count("*").alias("calls"))
    )
    outcomes = decisions.groupBy("submission_id").agg(
        F.max_by(leads.is_contract(settings), "id").alias("contracted")
    )
    group_cols = ["screener_owner", "month"]
    return (
        join_lookup(
            calls, outcomes, "submission_id", row_id=group_cols, count_keys=False
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("calls").alias("calls"),
            F.count("submission_id").alias("qualified_leads"),
            F.count_if("contracted").alias("contracts"),
        )
    )


def top_lost_reasons(
    spark: SparkSession, data_dir: str, *, places: int = 3
) -> DataFrame:
    """Return the top reasons for not qualifying and for not converting, by system and quarter."""
    group_cols = ["origin", "quarter", "outcome"]
    counts = (
        get_lost_consultations(Warehouse(spark, data_dir))
        .groupBy(*group_cols, "reason")
        .agg(F.count("*").alias("lost"))
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("lost").alias("all_lost"))
    return (
        top_per_key(counts, group_cols, [F.desc("lost"), "reason"], places)
        .join(totals, group_cols)
        .select(
            *group_cols,
            "place",
            "reason",
            "lost",
            F.expr("lost / all_lost").alias("share")
        )
    )


def get_lost_consultations(tables: Tables) -> DataFrame:
    """Return ``origin``, ``quarter``, ``outcome`` and ``reason`` per dated lost consultation."""
    reasons = ["reason_for_dnq", "not_converted_reason"]
    decisions = with_lost_reasons(
        leads.final_decisions(tables["decisions"]), tables["lookups"]
    )
    intake_status, _ = rules.intake_outcome(has_matter=F.isnotnull("matter_id"))
    intakes = tables["intakes"].withColumn("status_id", intake_status)
    consultations = union_by_name(
        decisions.selectExpr(
            "'legacy' AS origin", "consulta_date AS day", "status_id", *reasons
        ),
        intakes.selectExpr(
            "'crm' AS origin", "DATE(created_date) AS day", "status_id", *reasons
        ),
    )
    reason_columns = {
        rules.DOES_NOT_QUALIFY: F.col("reason_for_dnq"),
        rules.NOT_CONVERTED: F.col("not_converted_reason"),
    }
    is_lost = F.col("status_id").isin(list(LOST_OUTCOMES))
    return consultations.filter(is_lost & F.isnotnull("day")).select(
        "origin",
        F.trunc("day", "quarter").alias("quarter"),
        rules.map_values("status_id", LOST_OUTCOMES).alias("outcome"),
        F.coalesce(
            rules.map_values("status_id", reason_columns), F.lit("unknown")
        ).alias("reason"),
    )
