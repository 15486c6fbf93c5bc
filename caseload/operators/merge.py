"""Join-based upserts that compute a keyed table's next state from its current state and new rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.operators.skew import broadcast_limit, fits_broadcast, input_bytes

MERGE_ACTION = "merge_action"
INSERTED = "inserted"
CHANGED = "changed"
# The key is in the source, with the same values as in the target.
UNCHANGED = "unchanged"
# The key is not in the source.
KEPT = "kept"


def deduplicate_versions(
    records: DataFrame,
    key: str,
    columns: Sequence[str],
    sequence_by: Column,
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate to one row per key, as if upserting each record in ``sequence_by`` order.

    ``insert_only`` columns come from the key's first record and the other ``columns`` from its
    last. ``first_seen`` and ``last_seen`` hold the ``sequence_by`` values of those two records.
    """
    update_cols = [name for name in columns if name != key and name not in insert_only]
    first_record = F.min(F.struct(sequence_by.alias("first_seen"), *insert_only))
    last_record = F.max(F.struct(sequence_by.alias("last_seen"), *update_cols))
    deduplicated = records.groupBy(key).agg(
        first_record.alias("_first"), last_record.alias("_last")
    )
    return deduplicated.select(key, "_first.*", "_last.*")


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    insert_only: Sequence[str] = (),
    key_bytes: int | None = None,
) -> DataFrame:
    """Merge a source with one row per key into the target and add a ``merge_action`` column.

    On a match, target columns present in the source are overwritten, even with nulls, unless they
    are ``insert_only``. Inserted rows get null in columns missing from the source.
    ``key_bytes`` is an upper bound on the size of the source's keys, if the caller has measured it.
    """
    key_bytes = input_bytes(source) if key_bytes is None else key_bytes
    if fits_broadcast(target) or key_bytes > broadcast_limit(target.sparkSession):
        return _merge(target, source, key, insert_only, "full")
    # A full outer join shuffles both sides, so join a small source only to matching target rows.
    source_keys = F.broadcast(source.select(key))
    merged = _merge(
        target.join(source_keys, key, "left_semi"), source, key, insert_only, "full"
    )
    unmatched = target.join(source_keys, key, "left_anti").withColumn(
        MERGE_ACTION, F.lit(KEPT)
    )
    return merged.unionByName(unmatched).select(*target.columns, MERGE_ACTION)


def update(target: DataFrame, updates: DataFrame, key: str, scope: Column) -> DataFrame:
    """Like :func:`upsert`, but every key in ``updates`` must match a target row within ``scope``.

    Small updates do not shuffle the target; large ones shuffle only the rows within ``scope``.
    """
    if fits_broadcast(updates):
        return _merge(target, F.broadcast(updates), key, (), "left")
    out_of_scope = target.filter(~scope.eqNullSafe(True)).withColumn(
        MERGE_ACTION, F.lit(KEPT)
    )
    return _merge(target.filter(scope), updates, key, (), "left").unionByName(
        out_of_scope
    )


def _merge(
    target: DataFrame, source: DataFrame, key: str, insert_only: Sequence[str], how: str
) -> DataFrame:
    source_cols = set(source.columns) - {key}
    shared_cols = [name for name in target.columns if name in source_cols]
    update_cols = [name for name in shared_cols if name not in insert_only]
    # Flag row presence on each side because a null in the source must overwrite the target value.
    flagged_target = target.withColumn("_stored", F.lit(True)).alias("old")
    flagged_source = source.select(
        key, *shared_cols, F.lit(True).alias("_supplied")
    ).alias("new")

    def build_merge_expr(name: str) -> str:
        if name in update_cols:
            return f"IF(_supplied, new.`{name}`, old.`{name}`) AS `{name}`"
        if name in shared_cols:
            return f"IF(_stored, old.`{name}`, new.`{name}`) AS `{name}`"
        return f"`{name}`"

    unchanged_expr = (
        " AND ".join(f"old.`{name}` <=> new.`{name}`" for name in update_cols) or "true"
    )
    action_expr = f"""
        CASE WHEN _stored IS NULL THEN '{INSERTED}'
             WHEN _supplied IS NULL THEN '{KEPT}'
             WHEN {unchanged_expr} THEN '{UNCHANGED}'
             ELSE '{CHANGED}' END AS {MERGE_ACTION}"""
    return flagged_target.join(flagged_source, key, how).selectExpr(
        *map(build_merge_expr, target.columns), action_expr
    )
