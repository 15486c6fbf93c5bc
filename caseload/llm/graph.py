"""Group near-duplicates into connected components, using built-in Spark functions."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.staging import stage_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint in a staged table of edges ``(a, b)``.

    Each iteration labels every node with its lowest-ranked neighbour, including itself, and merges
    nodes with the same label. Ranking by id immediately contracts the stars and cliques formed by
    duplicates. After that, every other iteration ranks by hash, which shrinks any graph by a
    constant fraction.
    """
    edges, label_history = edges.filter("a <> b"), []
    for step in count():

        def rank(node_col: str) -> Column:
            return (
                F.xxhash64(F.lit(step), node_col)
                if step > 2 and step % 2
                else F.col(node_col)
            )

        label = (
            F.when(rank("a") < rank("b"), F.col("a"))
            .otherwise(F.col("b"))
            .alias("label")
        )
        endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), label)
        labels = stage_table(
            endpoints.groupBy("node").agg(
                F.min_by("label", rank("label")).alias("label")
            )
        )
        label_history.append(labels)
        edges = edges.join(labels.toDF("a", "x"), "a").join(labels.toDF("b", "y"), "b")
        edges = edges.filter("x <> y").selectExpr(
            "least(x, y) AS a", "greatest(x, y) AS b"
        )
        edges = stage_table(edges.distinct())
        if edges.isEmpty():
            break

    components = label_history.pop().toDF("node", "component")
    for labels in reversed(label_history):
        components = merge_components(labels.toDF("node", "component"), components)
    return components


def merge_components(components: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel ``components`` using a ``mapping`` of old to new ids, keeping unmapped ids."""
    return components.join(
        mapping.toDF("component", "merged"), "component", "left"
    ).select("node", F.coalesce("merged", "component").alias("component"))


def component_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return nodes with multiple ``copies`` or any links, with the component's minimum ``first``."""
    nodes = nodes.join(components, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    nodes = stage_table(nodes.withColumn("component", F.coalesce("component", "node")))
    representatives = stage_table(
        nodes.groupBy("component").agg(F.min("first").alias("first"))
    )
    return nodes.drop("first").join(representatives, "component").drop("component")


def collapse_exact_duplicates(
    df: DataFrame, sort_key: Column, *shared_cols: str
) -> DataFrame:
    """Deduplicate rows into a staged table with one ``node`` per non-null ``fingerprint``.

    ``copies`` is the row count and ``first`` is the minimum ``sort_key``. ``shared_cols`` names
    columns whose values are the same for all rows with a given fingerprint.
    """
    nodes = df.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    nodes = nodes.agg(
        F.count("*").alias("copies"),
        F.min(sort_key).alias("first"),
        *(F.first(name).alias(name) for name in shared_cols),
    )
    return stage_table(nodes.withColumn("node", F.monotonically_increasing_id()))


def assign_duplicate_classes(
    df: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``n_links`` and, for linked rows, the minimum ``first`` of their connected component.

    ``nodes`` comes from ``collapse_exact_duplicates``, and ``links`` from ``tiles.find_links``.
    """
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.selectExpr("node AS a", "root AS b")).join(
        degrees, "node"
    )
    duplicates = component_representatives(
        nodes.select("node", "fingerprint", "copies", "first"), components
    )
    duplicates = duplicates.selectExpr(
        "fingerprint", "first", "nvl(links, 0) + copies - 1 AS n_links"
    )
    return df.join(duplicates, "fingerprint", "left").fillna({"n_links": 0})
