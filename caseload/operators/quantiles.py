"""Exact quantiles of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values are binned by dropping their low-order bits, so a bin has at most 4,096 distinct values.
_BIN_BITS = 12


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute ``count`` and the named quantiles of a non-null integer column per non-null key.

    The quantile q, where 0 < q <= 1, is the value at rank ``ceil(q * count)`` in sorted order.
    Value counts are pre-aggregated before the shuffle. A histogram then identifies the bins that
    contain the target ranks, and only those bins are sorted.
    """
    bin_key = [*keys, "_bin"]
    frequencies = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_bin", F.shiftright(value_col, _BIN_BITS))
    )

    def contains_quantile(
        quantile: Fraction, cumulative_col: str, count_col: str
    ) -> Column:
        scaled_count = F.col("count") * quantile.numerator + (quantile.denominator - 1)
        rank = F.call_function("div", scaled_count, F.lit(quantile.denominator))
        return rank.between(
            F.col(cumulative_col) - F.col(count_col) + 1, F.col(cumulative_col)
        )

    key_window = Window.partitionBy(*keys)
    quantile_flags = F.array(
        *(contains_quantile(q, "_through_bin", "_bin_rows") for q in quantiles.values())
    )
    target_bins = (
        frequencies.groupBy(*bin_key)
        .agg(F.sum("_rows").alias("_bin_rows"))
        .withColumn("count", F.sum("_bin_rows").over(key_window))
        .withColumn("_through_bin", F.sum("_bin_rows").over(key_window.orderBy("_bin")))
        .filter(F.array_contains(quantile_flags, True))
    )

    cumulative_in_bin = F.sum("_rows").over(
        Window.partitionBy(*bin_key).orderBy(value_col)
    )
    ranked = frequencies.join(target_bins, bin_key).withColumn(
        "_through", F.col("_through_bin") - F.col("_bin_rows") + cumulative_in_bin
    )
    return ranked.groupBy(*keys, "count").agg(
        *(
            F.max(
                F.when(
                    contains_quantile(quantile, "_through", "_rows"), F.col(value_col)
                )
            ).alias(name)
            for name, quantile in quantiles.items()
        )
    )
