"""Tests that every job with reference SQL matches its result and uses a scalable query plan."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from caseload.jobs import discover_jobs
from tests.support import assert_matches_sql, get_physical_plan, get_reference_sql

JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}

# Matches Cartesian and nested loop joins, Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas"
    r"|Window .*\n(.*Sort .*\n)?.*SinglePartition"
)

parametrize_reference_jobs = pytest.mark.parametrize(
    "job", JOBS_WITH_REFERENCE_SQL.values(), ids=JOBS_WITH_REFERENCE_SQL
)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@parametrize_reference_jobs
def test_matches_reference_sql_on_sample_data(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, get_reference_sql(job))


@parametrize_reference_jobs
def test_matches_reference_sql_on_edge_cases_with_scalable_plan(
    spark, odd_dir, as_if_large, written_plans, job
):
    result_df = job(spark, odd_dir)
    assert not UNSCALABLE_PLAN_PATTERN.search(
        "\n".join([get_physical_plan(result_df), *written_plans])
    )
    assert_matches_sql(result_df, odd_dir, get_reference_sql(job))


def test_unscalable_plans_are_detected(spark):
    df = spark.range(100)
    assert UNSCALABLE_PLAN_PATTERN.search(
        get_physical_plan(df.selectExpr("rank() OVER (ORDER BY id)"))
    )
    assert UNSCALABLE_PLAN_PATTERN.search(
        get_physical_plan(df.join(df.toDF("other")).where("id < other"))
    )
