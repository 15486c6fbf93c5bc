"""Ancestor traversal for graphs where each node has at most one parent and cycles may occur.

Both operators use pointer jumping, which doubles the distance covered in each iteration, so a chain
of a million edges takes twenty iterations. They keep one row per node and never build the
transitive closure. The input has one row per ``node``, and a non-null ``parent`` is itself a node.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.money import null_to_zero
from caseload.operators.joins import join_lookup
from caseload.operators.unions import union_by_name
from caseload.sources.scratch import materialize


def chain_roots(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` and ``parent`` with the node's ``root`` and its ``depth`` below it.

    ``root`` and ``depth`` are null for nodes that are on a cycle or lead into one.
    """
    state = materialize(
        nodes.select(
            "node",
            "parent",
            F.coalesce("parent", "node").alias("reach"),
            F.isnotnull("parent").cast("bigint").alias("depth"),
            F.isnull("parent").alias("ended"),
        )
    )
    unresolved_count = state.filter("NOT ended").count()
    previous_count = None
    # Every unresolved acyclic chain resolves a node per iteration, so no progress implies cycles.
    while unresolved_count not in (0, previous_count):
        ancestors = state.selectExpr(
            "node AS reach", "struct(reach, depth, ended) AS ahead"
        )
        advanced = join_lookup(
            state.filter("NOT ended"), ancestors, "reach", row_id="node"
        ).selectExpr(
            "node",
            "parent",
            "ahead.reach",
            "depth + ahead.depth AS depth",
            "ahead.ended",
        )
        state = materialize(union_by_name(state.filter("ended"), advanced))
        unresolved_count, previous_count = (
            state.filter("NOT ended").count(),
            unresolved_count,
        )
    return state.selectExpr(
        "node",
        "parent",
        "IF(ended, reach, NULL) AS root",
        "IF(ended, depth, NULL) AS depth",
    )


def descendant_totals(nodes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sum ``value_cols`` over each ``node`` and all of its descendants.

    Each node is counted once, so every node on a cycle gets the totals of its connected component.
    """
    state = materialize(
        nodes.select(
            "node",
            F.col("parent").alias("reach"),
            F.col("node").alias("lowest"),
            F.lit(True).alias("reached"),
            F.lit(True).alias("moved"),
            F.struct(*value_cols).alias("own"),
            *value_cols,
        )
    )
    # A node that no longer propagates or receives sums is final, so later iterations skip it.
    is_active = F.col("reached") | F.isnotnull("reach")
    finalized = []
    while not state.filter("moved").isEmpty():
        finalized.append(state.filter(~is_active))
        state = materialize(_pointer_jump(state.filter(is_active), value_cols))

    # Only cycle nodes are still marked as reached. Their sums are overcounted, so recompute them.
    cycles = state.filter("reached").selectExpr("node AS reach", "lowest AS circle")
    component_totals = (
        join_lookup(
            state.select("node", "reach", "own.*"),
            cycles,
            "reach",
            row_id="node",
            how="inner",
        )
        .groupBy(F.col("circle").alias("lowest"))
        .agg(
            *(
                F.sum(name).cast(state.schema[name].dataType).alias(name)
                for name in value_cols
            )
        )
    )
    cycle_nodes = state.filter("reached").select("node", "lowest")
    cycle_nodes = join_lookup(
        cycle_nodes, component_totals, "lowest", row_id="node"
    ).drop("lowest")
    return union_by_name(*finalized, state.filter("NOT reached"), cycle_nodes).select(
        "node", *value_cols
    )


def _pointer_jump(state: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Advance the traversal state from distance d to distance 2d.

    ``reach`` is the ancestor d edges away, ``reached`` flags nodes that are some node's ``reach``,
    ``lowest`` is the minimum node on the path to ``reach``, and ``value_cols`` hold sums over
    descendants closer than d. At convergence, when no row has ``moved``, the reached nodes are
    exactly the cycle nodes and ``lowest`` identifies each cycle.
    """
    descendant_sums = (
        state.filter(F.isnotnull("reach"))
        .groupBy(F.col("reach").alias("node"))
        .agg(F.struct(*(F.sum(name).alias(name) for name in value_cols)).alias("below"))
    )
    ancestors = state.selectExpr("node AS reach", "struct(reach, lowest) AS ahead")
    joined = join_lookup(state, ancestors, "reach", row_id="node").join(
        descendant_sums, "node", "left"
    )

    is_reached = F.isnotnull("below")
    min_node = F.least("lowest", "ahead.lowest")
    has_changed = F.when(is_reached, min_node != F.col("lowest")).otherwise(
        F.col("reached")
    )
    return joined.select(
        "node",
        "ahead.reach",
        min_node.alias("lowest"),
        is_reached.alias("reached"),
        has_changed.alias("moved"),
        "own",
        *(
            (F.col(name) + null_to_zero(f"below.{name}"))
            .cast(state.schema[name].dataType)
            .alias(name)
            for name in value_cols
        ),
    )
