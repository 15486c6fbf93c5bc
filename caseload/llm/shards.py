"""Compute running totals over a materialized table without shuffling it.

Each task numbers the rows of the shard it writes. Adding the total size of all preceding shards
converts those local offsets to global offsets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shard_totals(df: DataFrame, size: Column) -> DataFrame:
    """Sum ``size`` per shard (``shard_size``) and over all preceding shards (``shard_start``)."""
    totals = df.groupBy("shard").agg(F.sum(size).alias("shard_size"))
    running_total = F.sum("shard_size").over(Window.orderBy("shard"))
    return totals.withColumn("shard_start", running_total - F.col("shard_size"))


def with_shard_start(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``shard_start``. The broadcast table holds only two numbers per task of one stage."""
    return df.join(F.broadcast(totals.select("shard", "shard_start")), "shard")
