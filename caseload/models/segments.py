"""Cluster legacy cases by payment behaviour for the collections team."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.money import sum_cents_as_dollars
from caseload.plans.ledger import COMPLETED, FAILED, charges, has_status
from caseload.sources.scratch import cached, materialize
from caseload.sources.warehouse import read_table

# Features are quantized to a grid with this many steps per standard deviation.
GRID_STEPS = 20
GRID_PARTITIONS = 4
# A single k-means run can waste a cluster on one outlier, so keep the best of several runs.
NUM_STARTS = 3


def segment_paying_cases(
    spark: SparkSession, data_dir: str, *, segments: int = 5, seed: int = 42
) -> DataFrame:
    """Return each billed case's attempt count, total paid, failure rate and k-means ``segment``.

    Centroids are fitted to grid cells weighted by case count. The number of cells is about the same
    for a billion cases as for a million, and the cells do not depend on row order.
    """
    cases = materialize(payment_behaviour(read_table(spark, data_dir, "billing")))
    cell = _grid_cell(cases)
    cells = (
        cases.groupBy(cell.alias("cell"))
        .count()
        .repartition(GRID_PARTITIONS, "cell")
        .sortWithinPartitions("cell")
        .withColumn("features", array_to_vector(F.col("cell")))
    )
    with cached(cells):
        n_clusters = min(segments, cells.count())
        if n_clusters < 2:
            return cases.withColumn("segment", F.lit(0))
        kmeans = KMeans(
            k=n_clusters, weightCol="count", predictionCol="segment", tol=0.5
        )
        models = [kmeans.setSeed(seed + run).fit(cells) for run in range(NUM_STARTS)]
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.6g}")
    )
    return best_model.transform(
        cases.withColumn("features", array_to_vector(cell))
    ).drop("features")


def payment_behaviour(billing: DataFrame) -> DataFrame:
    """Aggregate charge attempts, total paid and failure rate per case."""
    return (
        charges(billing.filter(F.isnotnull("case_id")))
        .groupBy("case_id")
        .agg(
            F.count("*").alias("attempts"),
            sum_cents_as_dollars(F.when(has_status(COMPLETED), F.col("cents"))).alias(
                "paid_total"
            ),
            (F.count_if(has_status(FAILED)) / F.count("*")).alias("failed_share"),
        )
    )


def _grid_cell(cases: DataFrame) -> Column:
    """Standardize a case's three features and round them to whole grid steps."""
    features = [
        F.log1p("attempts"),
        F.log1p(F.greatest("paid_total", F.lit(0))),
        F.col("failed_share"),
    ]
    # Round to nine decimals, beyond which floating-point results depend on summation order.
    stats = (
        F.array(F.round(F.avg(c), 9), F.round(F.stddev_pop(c), 9)) for c in features
    )
    quantized = (
        F.rint((feature - mean) / stddev * GRID_STEPS) if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, cases.agg(*stats).first())
    )
    return F.array(*quantized)
