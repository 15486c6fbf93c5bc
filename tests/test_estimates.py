"""Test that estimates and samples match exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from caseload import sql_fragments as sql
from caseload.finance import estimates
from caseload.finance.trust import sample_by_month, trust_audit_sample
from caseload.quality.links import approx_shared_phones
from caseload.sales.funnel import approx_distinct_leads
from caseload.sources.warehouse import read_table
from tests.support import to_multiset, run_sql


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(estimated, exact, key_size):
    """Assert that the count after the key matches exactly and the other values are within 5% or 2."""
    estimated, exact = (
        {row[:key_size]: row[key_size:] for row in to_multiset(rows)}
        for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    for key, (count, *distinct_counts) in exact.items():
        assert estimated[key][0] == count
        assert list(estimated[key][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_distinct_leads(spark, data_dir):
    reference_sql = f"""
    SELECT coalesce(m, 'ALL') AS month, coalesce(s, 'ALL') AS source, count(*), count(DISTINCT p)
    FROM (SELECT strftime(form_filled_date, '%Y-%m') AS m, {sql.source("marketing_source")} AS s,
                 {sql.phone("phone_number")} AS p FROM submissions)
    WHERE m IS NOT NULL AND p IS NOT NULL GROUP BY CUBE (m, s)"""
    assert_close(
        approx_distinct_leads(spark, data_dir),
        run_sql(data_dir, reference_sql),
        key_size=2,
    )


def test_active_payers(spark, data_dir):
    reference_sql = f"""
    WITH paid AS (SELECT case_id, paid_on::DATE AS d FROM {sql.COMPLETED} WHERE case_id IS NOT NULL)
    SELECT today, n, count(DISTINCT case_id) FILTER (d > today - 30), count(DISTINCT case_id)
    FROM (SELECT d AS today, count(*) AS n FROM paid GROUP BY d)
    JOIN paid ON d BETWEEN today - 89 AND today GROUP BY ALL"""
    estimated_df = estimates.approx_active_payers(spark, data_dir)
    assert_close(estimated_df, run_sql(data_dir, reference_sql), key_size=1)


def test_active_payers_with_cardinality_far_above_sketch_size(spark):
    billing_df = spark.range(400_000).selectExpr(
        "id AS case_id",
        "'COMPLETED' AS payment_status",
        "timestampadd(DAY, id % 100, TIMESTAMP_NTZ '2024-01-01') AS paid_on",
    )
    daily_rows = (
        estimates.estimate_active_payers(billing_df).orderBy("paid_day").collect()
    )
    for window_days in (30, 90):
        exact = [4000 * min(day, window_days) for day in range(1, 101)]
        assert [row[f"active_{window_days}"] for row in daily_rows] == pytest.approx(
            exact, rel=0.05
        )


def test_payment_quantiles(spark, data_dir):
    reference_sql = f"""
    SELECT ledger, month, list_sort(list(amount)) AS amounts
    FROM (SELECT 'legacy' AS ledger, {sql.month("paid_on")} AS month, amount FROM {sql.COMPLETED}
          UNION ALL SELECT 'crm', {sql.month("payment_date")}, amount FROM {sql.SETTLED_PAYMENTS})
    WHERE month IS NOT NULL AND amount IS NOT NULL GROUP BY ALL"""
    groups = {
        (g["ledger"], g["month"]): g["amounts"]
        for g in run_sql(data_dir, reference_sql).to_pylist()
    }
    estimated = estimates.approx_payment_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in estimated) == Counter(groups.keys())
    for row in estimated:
        amounts = groups[row[:2]]
        assert row.payments == len(amounts)
        tolerance = 0.005 * len(amounts) + 1
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_shared_phones(spark, data_dir):
    phones_sql = "SELECT phone_number FROM submissions WHERE phone_number IS NOT NULL"
    phone_counts = to_multiset(run_sql(data_dir, phones_sql))
    total = phone_counts.total()
    heavy_hitters = {
        (*phone, count, total)
        for phone, count in phone_counts.items()
        if count > total / 200
    }
    assert (
        set(to_multiset(approx_shared_phones(spark, data_dir)))
        == heavy_hitters
        != set()
    )


def test_audit_sample_has_up_to_fifty_distinct_payments_per_month(spark, data_dir):
    population_sql = f"""
    SELECT id, {sql.month("payment_date")} AS month, matter_id, amount,
           count(*) OVER (PARTITION BY month)
    FROM {sql.SETTLED_PAYMENTS} WHERE payment_date IS NOT NULL"""
    population = to_multiset(run_sql(data_dir, population_sql))
    sample = to_multiset(trust_audit_sample(spark, data_dir))
    assert sample <= population
    assert Counter(row[1] for row in sample) == {
        row[1]: min(row[4], 50) for row in population
    }


def test_audit_sample_is_unbiased_and_ignores_row_order_and_duplicates(
    spark, large_dir
):
    payments_df = read_table(spark, large_dir, "crm_payments")
    sample = to_multiset(sample_by_month(payments_df, 50, seed=42))
    redelivered_df = payments_df.union(payments_df.filter("amount > 500")).orderBy(
        F.rand(1)
    )
    assert to_multiset(sample_by_month(redelivered_df, 50, seed=42)) == sample
    assert to_multiset(sample_by_month(payments_df, 50, seed=43)) != sample

    rows_by_month = defaultdict(list)
    for row in to_multiset(
        sample_by_month(payments_df, 10**9, seed=42).filter("population >= 500")
    ):
        rows_by_month[row[1]].append(row)

    def amount_sort_key(row):
        return (-math.inf if row[3] is None else row[3], row[0])

    for sort_key in (itemgetter(0), amount_sort_key):
        lower_halves = (
            sorted(rows, key=sort_key)[: len(rows) // 2]
            for rows in rows_by_month.values()
        )
        hits = sum(row in sample for half in lower_halves for row in half)
        assert 0.4 <= hits / (50 * len(rows_by_month)) <= 0.6
