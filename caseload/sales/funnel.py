"""Lead funnel metrics: marketing sources, stages reached and wait times between stages."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.dates import elapsed, month_label, month_start
from caseload.functions.sketches import distinct_sketch
from caseload.functions.text import crm_key, phone_key, source_label
from caseload.operators.joins import join_lookup
from caseload.operators.quantiles import exact_quantiles
from caseload.plans import leads
from caseload.settings import REPORT_DEFAULTS, ReportSettings
from caseload.sources.warehouse import Tables, Warehouse, read_table

SUBTOTAL = "ALL"

# Start and end timestamp columns for each stage transition.
STAGE_TRANSITIONS = {
    "form_to_screening": ("form_at", "screening_at"),
    "screening_to_editor": ("screening_at", "editor_review_at"),
    "editor_to_decision": ("editor_review_at", "decision_at"),
    "form_to_decision": ("form_at", "decision_at"),
}
WAIT_QUANTILES = {
    "median_seconds": Fraction(1, 2),
    "p90_seconds": Fraction(9, 10),
    "max_seconds": Fraction(1),
}


def lead_funnel_by_source(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Count screened, qualified, consulted and converted leads by month and marketing source.

    Stages are counted independently, so a lead counts even if it skipped earlier stages.
    """
    stages = ("screened", "qualified", "consulted", "converted")
    return (
        lead_progress(Warehouse(spark, data_dir), settings)
        .groupBy("month", "source")
        .agg(
            F.count("*").alias("leads"),
            *(F.count_if(stage).alias(stage) for stage in stages)
        )
        .withColumn("conversion_rate", F.expr("converted / leads"))
    )


def lead_progress(tables: Tables, settings: ReportSettings) -> DataFrame:
    """Return one row per dated submission, flagging the stages reached in either sales system."""
    forms = (
        tables["submissions"]
        .filter(F.isnotnull("form_filled_date"))
        .select(
            F.col("id").alias("submission_id"),
            month_start("form_filled_date").alias("month"),
            source_label("marketing_source").alias("source"),
            crm_key("crm_intake_id").alias("intake_key"),
        )
    )
    calls = (
        leads.screenings(tables["lead_reviews"])
        .groupBy("submission_id")
        .agg((F.count_if(leads.is_qualified()) > 0).alias("qualified"))
    )
    decisions = (
        tables["decisions"]
        .groupBy("submission_id")
        .agg((F.count_if(leads.is_contract(settings)) > 0).alias("has_contract"))
    )
    intakes = (
        tables["intakes"]
        .groupBy(crm_key("id").alias("intake_key"))
        .agg((F.count("matter_id") > 0).alias("has_matter"))
    )
    return (
        join_lookup(forms, intakes, "intake_key", row_id="submission_id")
        .join(calls, "submission_id", "left")
        .join(decisions, "submission_id", "left")
        .withColumns(
            {
                "screened": F.isnotnull("qualified"),
                "consulted": F.isnotnull("has_contract") | F.isnotnull("has_matter"),
                "converted": F.col("has_contract") | F.col("has_matter"),
            }
        )
    )


def lead_stage_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, p90 and maximum wait time by month and stage transition."""
    wait_times = stage_wait_times(Warehouse(spark, data_dir))
    quantiles = exact_quantiles(wait_times, ["month", "leg"], "seconds", WAIT_QUANTILES)
    return quantiles.withColumnRenamed("count", "leads")


def stage_wait_times(tables: Tables) -> DataFrame:
    """Return the duration of each lead's stage transitions in whole ``seconds``.

    Transitions with missing or out-of-order timestamps are dropped.
    """
    forms = (
        tables["submissions"]
        .select(
            F.col("id").alias("submission_id"), leads.form_started_at().alias("form_at")
        )
        .filter(F.isnotnull("form_at"))
    )
    steps = leads.latest_steps(tables["lead_reviews"], tables["decisions"])
    transitions = (
        F.struct(
            F.lit(name).alias("leg"),
            F.col(start).alias("since"),
            F.col(end).alias("until"),
        )
        for name, (start, end) in STAGE_TRANSITIONS.items()
    )
    return (
        forms.join(steps, "submission_id")
        .select(month_start("form_at").alias("month"), F.inline(F.array(*transitions)))
        .filter("since <= until")
        .select(
            "month",
            "leg",
            elapsed("since", "until", timedelta(seconds=1)).alias("seconds"),
        )
    )


def approx_distinct_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct phone numbers that submitted forms, by month and marketing source.

    Subtotal rows use ``'ALL'`` for the month, the source or both, and count repeat leads once.
    """
    return estimate_distinct_leads(read_table(spark, data_dir, "submissions"))


def estimate_distinct_leads(submissions: DataFrame) -> DataFrame:
    """Build one HLL sketch per month and source, then merge the sketches for the subtotals."""
    sketches = (
        submissions.withColumn("lead", phone_key("phone_number"))
        .filter("form_filled_date IS NOT NULL AND lead IS NOT NULL")
        .groupBy(
            month_label("form_filled_date").alias("month"),
            source_label("marketing_source").alias("source"),
        )
        .agg(F.count("*").alias("forms"), distinct_sketch("lead").alias("leads"))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("leads"))
    return (
        sketches.cube("month", "source")
        .agg(F.sum("forms").alias("forms"), estimate.alias("distinct_leads"))
        .fillna(SUBTOTAL)
    )
