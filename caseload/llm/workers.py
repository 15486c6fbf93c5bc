"""Run this package's Python code on executors without requiring it to be installed there."""

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caseload.sources.files import Folder
from caseload.sources.scratch import get_shared_dir

Batches = Iterator[pa.RecordBatch]

_PACKAGE = "caseload"
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this package to executors once per context."""
    spark = df.sparkSession
    if spark.sparkContext not in _contexts_with_library:
        _ship_library(spark)
        _contexts_with_library.add(spark.sparkContext)
    return df.mapInArrow(func, schema)


def _ship_library(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, files(_PACKAGE), _PACKAGE)
    zip_name = f"{_PACKAGE}-workers.zip"
    staging_dir = Folder(spark, f"{get_shared_dir(spark)}/{_PACKAGE}").temporary_child()
    Folder(spark, staging_dir).create(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{staging_dir}/{zip_name}")


def _add_sources(
    archive: zipfile.ZipFile, source_dir: Traversable, prefix: str
) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
