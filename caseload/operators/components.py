"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration labels every vertex with its lowest-hash neighbour, including itself, and merges
vertices that share a label. The graph shrinks by a constant fraction each time regardless of its
topology, so long chains need few iterations and the total cost is a few scans of the edges.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.operators.joins import join_lookup
from caseload.operators.skew import HotKeys
from caseload.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``vertex`` that has an edge ``(a, b)`` to another vertex.

    The component id is an arbitrary vertex of that component.
    """
    labels_by_iteration = []
    edges = materialize(_simplify_edges(edges))
    for seed in count():
        labels = _assign_labels(edges, seed)
        labels_by_iteration.append(labels)
        edges = materialize(_contract_edges(edges, labels))
        if edges.isEmpty():
            break

    # Compose the labels in reverse order so each join is only as large as that iteration's graph.
    components = labels_by_iteration.pop().withColumnRenamed("label", "component")
    for labels in reversed(labels_by_iteration):
        component_by_label = components.withColumnRenamed("vertex", "label")
        components = join_lookup(
            labels, component_by_label, "label", row_id="vertex"
        ).select("vertex", F.coalesce("component", "label").alias("component"))
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, normalise edge direction and deduplicate."""
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _assign_labels(edges: DataFrame, seed: int) -> DataFrame:
    def hash_vertex(vertex_col: str) -> Column:
        return F.xxhash64(F.lit(seed), vertex_col)

    min_hash_endpoint = F.when(
        hash_vertex("a") < hash_vertex("b"), F.col("a")
    ).otherwise(F.col("b"))
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("vertex"), min_hash_endpoint.alias("label")
    )
    return endpoints.groupBy("vertex").agg(
        F.min_by("label", hash_vertex("label")).alias("label")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        endpoint_labels = labels.toDF(endpoint, f"label_{endpoint}")
        relabelled = join_lookup(
            relabelled,
            endpoint_labels,
            endpoint,
            row_id=other_endpoint,
            hot=HotKeys(edges, endpoint),
        )
    return _simplify_edges(relabelled.selectExpr("label_a AS a", "label_b AS b"))
