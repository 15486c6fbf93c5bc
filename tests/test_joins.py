"""Tests that skew-safe joins match plain joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from caseload.operators import joins, skew
from caseload.operators.skew import HotKeys, fits_broadcast
from caseload.session import session_conf
from caseload.sources.scratch import materialize
from tests.support import to_multiset, largest_task_share, get_physical_plan


def make_skewed_df(spark, num_rows, hot_key, id_column):
    """Build a DataFrame with 1/3 hot keys, 1/6 null keys and the rest over a few hundred keys."""
    key_expr = f"CASE WHEN id % 3 = 0 THEN {hot_key} WHEN id % 6 = 1 THEN NULL ELSE id % 400 END"
    return spark.range(num_rows).selectExpr(f"{key_expr} AS key", f"id AS {id_column}")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(spark, as_if_large, how):
    df = make_skewed_df(spark, 3000, 7, "row")
    lookup_df = spark.range(300).selectExpr("id % 250 AS key", "id AS value")
    joined_df = joins.join_lookup(df, lookup_df, "key", row_id="row", how=how)
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_child_key", [7, 8, 1000])
def test_join_children_matches_plain_left_join(spark, as_if_large, hot_child_key):
    parent_df = make_skewed_df(spark, 300, 7, "row")
    child_df = make_skewed_df(spark, 30, hot_child_key, "child")
    joined_df = joins.join_children(
        parent_df, child_df, "key", row_id="row", child_id="child"
    )
    assert to_multiset(joined_df) == to_multiset(
        parent_df.join(child_df, "key", "left")
    )


def test_join_lookup_distributes_hot_and_null_keys(spark, unmerged_tasks):
    df = make_skewed_df(spark, 30000, 7, "row")
    lookup_df = spark.range(400).toDF("key")
    assert largest_task_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        largest_task_share(joins.join_lookup(df, lookup_df, "key", row_id="row")) < 0.2
    )


def test_join_children_distributes_children_of_single_parent(spark, unmerged_tasks):
    parent_df = spark.range(400).toDF("key")
    child_df = make_skewed_df(spark, 30000, 7, "child")
    joined_df = joins.join_children(
        parent_df, child_df, "key", row_id="key", child_id="child"
    )
    assert largest_task_share(joined_df) < 0.2


def test_aqe_skew_join_applies_to_aggregated_lookup_table(spark, as_if_large):
    df = make_skewed_df(spark, 300000, 7, "row")
    lookup_df = spark.range(4000).groupBy((F.col("id") % 400).alias("key")).count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_conf(spark, low_skew_thresholds):
        joined_df = joins.join_lookup(
            df, lookup_df, "key", row_id="row", count_keys=False
        )
        joined_df.toArrow()
        assert "skew=true" in get_physical_plan(joined_df)


def test_fits_broadcast_requires_known_size_below_threshold(spark):
    unknown_size_df = spark.createDataFrame([(1,)], "key long")
    materialized_df = materialize(unknown_size_df)
    assert fits_broadcast(materialized_df) and not fits_broadcast(unknown_size_df)
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "100b"}):
        assert not fits_broadcast(materialized_df)


def test_join_codes_skips_broadcast_above_size_limit(spark, as_if_large, monkeypatch):
    df, codes_df = spark.range(10), spark.range(1000)
    assert "Broadcast" in get_physical_plan(joins.join_codes(df, codes_df, "id"))
    monkeypatch.setattr(joins, "MAX_CODE_LIST_BYTES", 100)
    assert "Broadcast" not in get_physical_plan(joins.join_codes(df, codes_df, "id"))


def test_hot_keys_exclude_null_and_rare_keys(spark, unmerged_tasks):
    assert to_multiset(HotKeys(make_skewed_df(spark, 3000, 7, "row"), "key").table) == {
        (7, 11): 1
    }


def test_hot_key_threshold_is_independent_of_table_size_and_partition_count(spark):
    threshold = skew.ROWS_PER_TASK
    key_expr = f"CASE WHEN id <= {threshold} THEN -1 WHEN id <= {2 * threshold} THEN -2 ELSE id % 1000 END"
    with session_conf(spark, {"spark.sql.shuffle.partitions": "20000"}):
        hot_keys = HotKeys(
            spark.range(40_000_000).selectExpr(f"{key_expr} AS key"), "key"
        )
        assert to_multiset(hot_keys.table) == {(-1, 2): 1}


@pytest.mark.parametrize("broadcast_bytes", [0, HotKeys.MAX_BROADCAST_BYTES])
def test_join_lookup_distributes_hundreds_of_hot_keys(
    spark, unmerged_tasks, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(HotKeys, "MAX_BROADCAST_BYTES", broadcast_bytes)
    df = spark.range(300_000).selectExpr("id % 300 AS key", "id AS row")
    joined_df = joins.join_lookup(df, spark.range(300).toDF("key"), "key", row_id="row")
    row_tasks = joined_df.select("key", F.spark_partition_id().alias("task")).toArrow()
    tasks_per_key = row_tasks.group_by("key").aggregate([("task", "count_distinct")])
    assert (
        len(row_tasks) == 300_000
        and min(tasks_per_key["task_count_distinct"].to_pylist()) > 1
    )


def test_join_lookup_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        joins.join_lookup(
            spark.range(1), spark.range(1).selectExpr("1.0 AS id"), "id", row_id="id"
        )


def test_match_any_matches_join_on_either_key(spark):
    keys = ["x", "y", "z", None]
    df = spark.createDataFrame(
        [(a, b) for a in keys for b in keys], "a string, b string"
    )
    codes_df = spark.createDataFrame(
        [(1, "x"), (2, "x"), (3, "y"), (4, None)], "code int, zip string"
    )
    matched_df = joins.match_any(df, codes_df, {"a": "zip", "b": "zip"}, into="entries")
    expected_df = df.join(codes_df, F.expr("a = zip OR b = zip"), "left")
    assert to_multiset(
        matched_df.select("a", "b", F.inline_outer("entries"))
    ) == to_multiset(expected_df)
