"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseload.functions import ColumnOrName

# A sketch has 2 ** 14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate into a HyperLogLog sketch for ``hll_union_agg`` and ``hll_sketch_estimate``."""
    return F.hll_sketch_agg(value, SKETCH_BITS)
