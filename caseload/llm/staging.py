"""Stage intermediate tables between the steps of an operator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.session import session_conf
from caseload.sources.scratch import materialize

MAX_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stage_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory so it survives executor loss.

    Spark is configured to clean up the upstream shuffle files immediately. Staging also lets
    adaptive query execution split skewed keys when joining two staged tables, which it cannot do
    directly after an aggregation.
    """
    with session_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def stage_for_join(df: DataFrame) -> DataFrame:
    """Stage a narrow DataFrame (a few numeric columns) for a join with a large table.

    Adds a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows. Larger inputs use a
    shuffle join.
    """
    df = stage_table(df)
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
