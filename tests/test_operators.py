"""Tests comparing the relational operators with brute-force Python implementations."""

import math
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseload.operators.chains import chain_roots, descendant_totals
from caseload.operators.components import connected_components
from caseload.operators.merge import deduplicate_versions, update, upsert
from caseload.operators.near_matches import near_matches
from caseload.operators.picks import first_per_key
from caseload.operators.quantiles import exact_quantiles
from caseload.operators.running import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from caseload.operators.runs import merge_intervals
from caseload.operators.skew import HotKeys
from caseload.operators.unions import conform_to_schema
from caseload.sources.scratch import materialize
from tests.support import (
    to_multiset,
    collect_by_key,
    largest_task_share,
    get_physical_plan,
)

START = datetime(2024, 3, 9, 22)

values = st.none() | st.integers(0, 2)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    stored=st.dictionaries(st.integers(0, 5), st.tuples(values, values, values)),
    records=st.lists(st.tuples(st.integers(0, 8), values, values), max_size=20),
)
def test_batch_upsert_matches_sequential_upserts_and_is_idempotent(
    spark, stored, records
):
    expected = dict(stored)
    for key, name, status in records:
        original_name, _, local = expected.get(key, (name, None, None))
        expected[key] = (original_name, status, local)

    target_df = spark.createDataFrame(
        [(key, *row) for key, row in stored.items()],
        "id int, name int, status int, local int",
    )
    versions_df = spark.createDataFrame(
        [(n, *record) for n, record in enumerate(records)],
        "n int, id int, name int, status int",
    )
    source_df = deduplicate_versions(
        versions_df, "id", ["name", "status"], F.col("n"), ["name"]
    )
    merged_df = upsert(target_df, source_df, "id", ["name"]).drop("merge_action")
    remerged_rows = upsert(merged_df, source_df, "id", ["name"]).collect()
    assert {row.id: row[1:4] for row in remerged_rows} == expected
    assert {row.merge_action for row in remerged_rows} <= {"unchanged", "kept"}


def test_partial_update_writes_nulls_and_preserves_other_columns(spark):
    target_rows = [(1, 1, "a"), (2, 2, "b"), (3, 3, "c")]
    target_df = spark.createDataFrame(target_rows, "id int, x int, y string")
    updates_df = spark.createDataFrame([(1, None), (2, 2), (4, 4)], "id int, x int")
    expected = {
        1: (None, "a", "changed"),
        2: (2, "b", "unchanged"),
        3: (3, "c", "kept"),
    }
    columns = ("id", "x", "y", "merge_action")
    for source_df in (updates_df, materialize(updates_df)):
        assert (
            collect_by_key(
                update(target_df, source_df, "id", F.expr("nullif(x, 3) < 3")), *columns
            )
            == expected
        )
    assert collect_by_key(upsert(target_df, updates_df, "id"), *columns) == {
        **expected,
        4: (4, None, "inserted"),
    }


def test_upsert_merges_small_source_into_large_target(spark):
    target_df = spark.range(2_000_000).selectExpr("id % 2 AS x", "id")
    source_df = spark.range(1_999_998, 2_000_001).selectExpr("id", "0L AS x")
    merged_df = upsert(target_df, source_df, "id")
    assert merged_df.columns == [
        "x",
        "id",
        "merge_action",
    ] and "LeftAnti" in get_physical_plan(merged_df)
    action_counts = collect_by_key(
        merged_df.groupBy("merge_action").count(), "merge_action", "count"
    )
    assert action_counts == {
        "kept": 1_999_998,
        "unchanged": 1,
        "changed": 1,
        "inserted": 1,
    }


def test_first_per_key_sorts_nulls_last_and_limits_before_shuffle(spark):
    df = spark.createDataFrame(
        [(1, None), (1, 5), (None, 2), (None, 1)], "key int, x int"
    )
    result_df = first_per_key(df, ["key"], ["x"])
    assert collect_by_key(result_df, "key", "x") == {1: 5, None: 1}
    assert "row_number(), 1, Partial" in get_physical_plan(result_df)


def test_conform_to_schema_renames_casts_and_adds_null_columns(spark):
    schema = {"a": "string", "id": "int", "c": "date", "d": "bigint"}
    result_df = conform_to_schema(
        spark.range(1), schema, a="id", c=None, d=F.col("id") + 1
    )
    assert dict(result_df.dtypes) == schema and list(to_multiset(result_df)) == [
        ("0", 0, None, 1)
    ]
    with pytest.raises(ValueError, match="typo"):
        conform_to_schema(spark.range(1), schema, typo="id")


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_running_aggregates_do_not_depend_on_hot_key_splitting(
    spark, as_if_large, backwards, inclusive
):
    rng = Random(1)
    events = [
        (key, START + timedelta(minutes=minute), rng.choice([None, None, -3, 1, 5]))
        for key in ("hot", "cold")
        for minute in rng.sample(range(0, 900, 10), 40)
    ]

    def compute_expected(key, current_time):
        in_frame = (
            (lambda time: time > current_time)
            if backwards
            else (lambda time: time < current_time)
        )
        frame_values = [
            x
            for k, time, x in events
            if k == key
            and x is not None
            and (in_frame(time) or inclusive and time == current_time)
        ]
        return (
            (sum(frame_values), min(frame_values), max(frame_values))
            if frame_values
            else (None, None, None)
        )

    df = spark.createDataFrame(events, "key string, time timestamp_ntz, x long")
    aggregates = {
        "sum": running_sum("x"),
        "min": running_min("x"),
        "max": running_max("x"),
    }
    hot_keys = HotKeys(df.filter("key = 'hot'"), "key")
    result_df = with_running_aggregates(
        df,
        ["key"],
        "time",
        aggregates,
        hot=hot_keys,
        backwards=backwards,
        inclusive=inclusive,
    )
    assert to_multiset(result_df) == Counter(
        (*event, *compute_expected(*event[:2])) for event in events
    )


def test_running_sum_distributes_single_key_across_tasks(spark, unmerged_tasks):
    df = spark.range(20000).selectExpr(
        "id DIV 20000 AS key",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2024-01-01') AS time",
        "id",
    )
    hot_keys = HotKeys(df, "key")
    totals_df = with_running_aggregates(
        df, ["key"], "time", {"total": running_sum("id")}, hot=hot_keys
    )
    assert largest_task_share(totals_df) < 0.2


def test_merge_intervals_supports_incremental_batches(spark):
    rng, gap = Random(2), timedelta(minutes=10)
    times = [START + timedelta(minutes=rng.randrange(0, 3000, 5)) for _ in range(300)]
    expected = []
    for time in sorted(times):
        if expected and time - expected[-1][2] <= gap:
            expected[-1] = ("key", expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append(("key", time, time, 1))

    schema = "key string, first_at timestamp_ntz, last_at timestamp_ntz, events long"
    initial_df, late_df = (
        spark.createDataFrame([("key", time, time, 1) for time in batch], schema)
        for batch in (times[:200], times[200:])
    )
    intervals_df = merge_intervals(initial_df, ["key"], gap, {"events": F.sum})
    assert to_multiset(
        merge_intervals(intervals_df.union(late_df), ["key"], gap, {"events": F.sum})
    ) == Counter(expected)


def test_exact_quantiles_use_nearest_rank(spark):
    rng = Random(3)
    groups = {
        size: [
            rng.choice([0, 4095, 4096, rng.randrange(-9999, 10**6)])
            for _ in range(size)
        ]
        for size in (1, 2, 10, 70, 501)
    }
    quantiles = {"p50": Fraction(1, 2), "p90": Fraction(9, 10), "top": Fraction(1)}
    df = spark.createDataFrame(
        [(g, x) for g, xs in groups.items() for x in xs], "g int, x long"
    )
    assert collect_by_key(
        exact_quantiles(df, ["g"], "x", quantiles), "g", "count", *quantiles
    ) == {
        size: (size, *(sorted(xs)[math.ceil(size * q) - 1] for q in quantiles.values()))
        for size, xs in groups.items()
    }


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(4)
    edges = [(n, n + 1) for n in range(500)] + [(1000, 1000 + n) for n in range(300)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(160)
    ]
    edges += [(5, 4), (5, 4), (9999, 9999), (None, 3)]
    component_by_vertex = {}
    for a, b in edges:
        if a is not None and a != b:
            merged = component_by_vertex.get(
                a, frozenset([a])
            ) | component_by_vertex.get(b, frozenset([b]))
            component_by_vertex.update(dict.fromkeys(merged, merged))

    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    members = components_df.groupBy("component").agg(F.collect_list("vertex")).collect()
    assert {frozenset(row[1]) for row in members} == set(component_by_vertex.values())


@pytest.fixture(scope="module")
def parents():
    """Return a parent map with a long chain, varied cycles, a path into a cycle and random edges."""
    rng = Random(5)
    graph = {0: None, **{n: n - 1 for n in range(1, 70)}}
    for start, length in ((100, 2), (110, 3), (120, 8), (130, 37)):
        graph.update({start + n: start + (n + 1) % length for n in range(length)})
    graph.update({-n: -n + 1 for n in range(2, 20)} | {-1: 111})
    graph.update({n: rng.choice([None, *range(200, 260)]) for n in range(200, 260)})
    return graph


def get_ancestor_chain(node, parents):
    chain = []
    while node is not None and node not in chain:
        chain.append(node)
        node = parents[node]
    return chain


def test_chain_roots(spark, parents):
    chains = {node: get_ancestor_chain(node, parents) for node in parents}
    nodes_df = spark.createDataFrame(list(parents.items()), "node int, parent int")
    assert collect_by_key(chain_roots(nodes_df), "node", "root", "depth") == {
        node: (
            (chain[-1], len(chain) - 1) if parents[chain[-1]] is None else (None, None)
        )
        for node, chain in chains.items()
    }


def test_descendant_totals_count_each_node_once(spark, parents):
    expected = Counter()
    for node in parents:
        expected.update(dict.fromkeys(get_ancestor_chain(node, parents), node * node))
    nodes_df = spark.createDataFrame(list(parents.items()), "node long, parent long")
    totals_df = descendant_totals(
        nodes_df.withColumn("x", F.expr("node * node")), ["x"]
    )
    assert collect_by_key(totals_df, "node", "x") == dict(expected)


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        previous, costs = costs, [i]
        for j, y in enumerate(b, start=1):
            costs.append(
                min(previous[j] + 1, costs[-1] + 1, previous[j - 1] + (x != y))
            )
    return costs[-1]


def test_near_matches_finds_all_pairs_within_edit_distance(spark):
    rng, alphabet = Random(6), "abé😀"

    def apply_random_edits(word):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos]
                + rng.choice(["", *alphabet])
                + word[pos + rng.randrange(2) :]
            )
        return word

    lengths = [*range(25), *range(25), 120]
    left = {"".join(rng.choices(alphabet, k=length)) for length in lengths}
    right = {apply_random_edits(word) for word in sorted(left) for _ in range(25)}
    distances = {
        (a, b): edit_distance(a, b)
        for a in left
        for b in right
        if abs(len(a) - len(b)) < 3
    }

    def make_text_df(words, other_block):
        rows = [
            (block, word) for word in [*words, None] for block in (1, other_block, None)
        ]
        return materialize(spark.createDataFrame(rows, "block int, text string"))

    matches_df = near_matches(
        make_text_df(left, 2), make_text_df(right, 3), ["block"], "text"
    )
    assert to_multiset(matches_df) == Counter(
        (1, *pair, d) for pair, d in distances.items() if d <= 2
    )
