"""Directory-based access to the law firm's tables."""

import logging
from collections.abc import Iterator, Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from caseload.sources.schemas import TABLES, to_ddl
from caseload.sources.scratch import new_scratch_path
from caseload.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)

# Transformations that need many tables take any mapping of table name to DataFrame.
Tables = Mapping[str, DataFrame]

# The input tables that the sync and repair jobs publish new versions of.
MAINTAINED_TABLES = ("intakes", "matters", "submissions")


class Warehouse(Tables):
    """Input tables ``<data_dir>/<name>.parquet``, and tables that jobs publish in ``target_dir``.

    Input files are immutable. Once a job has published a version of an input table, that version
    takes precedence, looked up first in ``target_dir`` and then in ``data_dir``. Every job
    therefore sees the output of syncs that wrote to the data directory.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, target_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.target_dir = str(target_dir or data_dir).rstrip("/")
        self._inputs: dict[str, DataFrame] = {}

    @classmethod
    def for_writing(
        cls, spark: SparkSession, data_dir: str, target_dir: str | None
    ) -> Self:
        """Create a warehouse that publishes to ``target_dir``, or a new scratch path if unset."""
        warehouse = cls(
            spark, data_dir, target_dir or new_scratch_path(spark, "output")
        )
        log.info("Publishing to %s", warehouse.target_dir)
        return warehouse

    def __getitem__(self, name: str) -> DataFrame:
        """Read the current version of a table with only the columns in its declared schema."""
        df = self.stored(name)
        metadata_columns = [
            column for column in df.columns if column not in TABLES[name]
        ]
        return df.drop(*metadata_columns) if metadata_columns else df

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)

    def stored(self, name: str) -> DataFrame:
        """Read the current version of a table, including any metadata columns added by jobs."""
        if name in MAINTAINED_TABLES:
            for directory in dict.fromkeys([self.target_dir, self.data_dir]):
                table = SnapshotTable(self.spark, f"{directory}/{name}")
                if snapshot := table.current():
                    return table.read(snapshot)
        # List files only once, so every scan of a table within a job reads the same files.
        if name not in self._inputs:
            reader = self.spark.read.schema(to_ddl(TABLES[name]))
            self._inputs[name] = reader.parquet(f"{self.data_dir}/{name}.parquet")
        return self._inputs[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table as a streaming file source."""
        reader = self.spark.readStream.schema(to_ddl(TABLES[name]))
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark skips files modified over a week before the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        # Use a glob so that the path can be either a single file or a directory.
        return reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")

    def table(self, name: str) -> SnapshotTable:
        """Return the named snapshot table in ``target_dir``, which may not exist yet."""
        return SnapshotTable(self.spark, f"{self.target_dir}/{name}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory with its declared schema."""
    return Warehouse(spark, data_dir)[name]
