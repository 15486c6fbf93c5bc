"""Month-end caseload history, reconstructed from legacy case timelines."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.dates import month_start
from caseload.plans.cases import newest_first
from caseload.settings import REPORT_DEFAULTS
from caseload.sources.warehouse import read_table

FIRST_MONTH = date(2022, 1, 1)


def caseload_at_month_end(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = FIRST_MONTH,
    last_month: date = REPORT_DEFAULTS.as_of,
) -> DataFrame:
    """Count the cases in each status at each month end, and how many entered it that month."""
    cases = read_table(spark, data_dir, "legacy_cases")
    return count_by_month(status_intervals(cases), first_month, last_month)


def status_intervals(legacy_cases: DataFrame) -> DataFrame:
    """Return the month-end ``status`` for each case and month that has timeline entries.

    The status is valid from month ``since`` (inclusive) to ``until`` (exclusive). ``is_new`` flags
    a change from the previous month-end status. Each case has at most one row per month.
    """

    def is_complete(entry: Column) -> Column:
        return entry["activity"].isNotNull() & entry["instant"].isNotNull()

    def to_monthly_status(entry: Column) -> Column:
        return F.struct(
            month_start(entry["instant"]).alias("since"),
            entry["activity"].alias("status"),
        )

    def is_last_of_month(entry: Column, index: Column) -> Column:
        return ~entry["since"].eqNullSafe(F.get("entries", index - 1)["since"])

    def to_interval(entry: Column, index: Column) -> Column:
        next_entry = F.get("entries", index - 1)
        prev_entry = F.get("entries", index + 1)
        is_new = ~entry["status"].eqNullSafe(prev_entry["status"])
        return entry.withField("until", next_entry["since"]).withField("is_new", is_new)

    # The timeline is an array column, so sort it within the row (newest first) to avoid a shuffle.
    timeline = F.sort_array(
        F.transform(F.filter("timeline", is_complete), newest_first)
    )["entry"]
    return (
        legacy_cases.select(F.transform(timeline, to_monthly_status).alias("entries"))
        .select(F.filter("entries", is_last_of_month).alias("entries"))
        .select(F.inline(F.transform("entries", to_interval)))
    )


def count_by_month(
    intervals: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count cases by month and status, aggregating identical intervals before exploding them."""
    start = F.greatest("since", F.lit(first_month.replace(day=1)))
    end = F.least(F.add_months("until", -1), F.lit(last_month))
    entered_this_month = F.col("is_new") & (F.col("month") == F.col("since"))
    return (
        intervals.groupBy("status", "since", "until", "is_new")
        .count()
        .filter(start <= end)
        .withColumn(
            "month", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
        )
        .groupBy("month", "status")
        .agg(
            F.sum("count").alias("case_count"),
            F.sum(F.when(entered_this_month, F.col("count")).otherwise(0)).alias(
                "entered"
            ),
        )
    )
