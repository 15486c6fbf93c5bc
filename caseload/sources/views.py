"""Register and refresh temporary views for SQL users."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from caseload.sources.warehouse import Warehouse

ViewDefinition = Callable[[Warehouse], DataFrame]

# A view's plan is bound to a fixed set of files, so keep its definition per session to rebuild it.
_view_definitions: WeakKeyDictionary[
    SparkSession, dict[str, tuple[str, str, ViewDefinition]]
]
_view_definitions = WeakKeyDictionary()
_deferred_refreshes: set[tuple[SparkSession, str]] = set()


def publish_view(
    warehouse: Warehouse, name: str, definition: ViewDefinition
) -> DataFrame:
    """Register a non-materialized temporary view and return it as a DataFrame.

    A definition may reference previously published views.
    """
    definition(warehouse).createOrReplaceTempView(name)
    session_views = _view_definitions.setdefault(warehouse.spark, {})
    session_views[name] = (warehouse.data_dir, warehouse.target_dir, definition)
    return warehouse.spark.table(name)


def refresh_views(spark: SparkSession, directory: str) -> None:
    """Refresh the session's views over a data or target directory to the latest table versions.

    Sync and repair jobs refresh their own session. Other sessions must call this to see updates.
    """
    directory = str(directory).rstrip("/")
    if (spark, directory) in _deferred_refreshes:
        return
    for name, (*view_dirs, definition) in list(
        _view_definitions.get(spark, {}).items()
    ):
        if directory in view_dirs and spark.catalog.tableExists(name):
            publish_view(Warehouse(spark, *view_dirs), name, definition)


@contextmanager
def refreshing_once(warehouse: Warehouse) -> Iterator[None]:
    """Defer view refreshes until the block exits, so that several syncs trigger only one."""
    refresh_key = (warehouse.spark, warehouse.target_dir)
    _deferred_refreshes.add(refresh_key)
    try:
        yield
    finally:
        _deferred_refreshes.discard(refresh_key)
        refresh_views(*refresh_key)
