"""Versioned Parquet tables with atomic commits.

Rows are always written to a new directory under ``data/``. They become visible once a numbered
manifest under ``versions/`` references that directory. Readers use the highest version, so they
never see a partial write, and files they may be reading are never overwritten or deleted.

Each table supports one writer at a time. A commit fails if another writer has committed first.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseload.operators.picks import first_per_key
from caseload.sources.files import Folder

# Compact the table with a full rewrite once it has more than this many change sets.
MAX_CHANGE_SETS = 16

_SEQUENCE = "_change_sequence"
_DELETED = "_change_deleted"

# Maps each job to metadata about its last write: a run or batch id, and row counts.
CommitMetadata = Mapping[str, Mapping[str, object]]


@dataclass(frozen=True)
class Snapshot:
    """Manifest of the data directories that make up one table version."""

    version: int
    schema: str
    folder: str
    change_folders: Sequence[str] = ()
    key: Sequence[str] = ()
    receipts: CommitMetadata = field(default_factory=dict)
    # The jobs that recorded commit metadata in this version.
    written_by: Sequence[str] = ()


class SnapshotTable:
    """A versioned table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = Folder(spark, f"{path}/versions")

    def current(self) -> Snapshot | None:
        """Return the latest committed snapshot, or None if there is none."""
        name = self._versions.last_name("*.json")
        return self._load(name) if name else None

    def history(self) -> list[Snapshot]:
        """Return all committed snapshots, oldest first."""
        return [self._load(name) for name in self._versions.names("*.json")]

    def receipt(self, job: str) -> Mapping[str, object]:
        """Return a job's latest commit metadata, or an empty mapping if it has never written."""
        current = self.current()
        return current.receipts.get(job, {}) if current else {}

    def receipt_log(self) -> DataFrame:
        """Return all commit metadata as rows of ``version``, ``job``, ``name`` and ``value``."""
        schema = "version int, written_by array<string>, receipts map<string, map<string, string>>"
        return (
            self.spark.read.json(f"{self.path}/versions/*.json", schema)
            .withColumn("job", F.explode("written_by"))
            .select(
                "version",
                "job",
                F.explode(F.expr("receipts[job]")).alias("name", "value"),
            )
        )

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read a snapshot (the current one by default), merging in its change sets."""
        snapshot = snapshot or self.current()
        if snapshot is None:
            raise FileNotFoundError(f"Nothing has been published to {self.path}")
        schema = StructType.fromJson(json.loads(snapshot.schema))
        base = self._scan(schema, snapshot.folder)
        if not snapshot.change_folders:
            return base

        key = list(snapshot.key)
        schema = schema.add(_SEQUENCE, "integer").add(_DELETED, "boolean")
        changes = self._scan(schema, *snapshot.change_folders)
        latest_changes = first_per_key(changes, key, [F.desc(_SEQUENCE), _DELETED])
        unchanged = base.join(changes.select(*key), key, "left_anti")
        return (
            latest_changes.filter(~F.col(_DELETED))
            .select(*base.columns)
            .unionByName(unchanged)
        )

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> Snapshot:
        """Write rows without exposing them to readers until the returned snapshot is committed."""
        version = next_version(self.current())
        return Snapshot(version, rows.schema.json(), self._write(rows, partition_by))

    def commit(
        self, snapshot: Snapshot, receipts: CommitMetadata | None = None
    ) -> Snapshot:
        """Atomically commit a staged snapshot together with its commit metadata."""
        current = self.current()
        if snapshot.version != next_version(current):
            raise RuntimeError(
                f"Another job has published to {self.path} in the meantime."
            )
        previous = current.receipts if current else {}
        receipts = receipts or {}
        snapshot = replace(
            snapshot, receipts={**previous, **receipts}, written_by=list(receipts)
        )
        self._versions.create_text(
            f"{snapshot.version:010d}.json", json.dumps(asdict(snapshot))
        )
        return snapshot

    def publish(
        self, rows: DataFrame, receipts: CommitMetadata | None = None
    ) -> DataFrame:
        """Replace the table's contents and return the committed rows."""
        return self.read(self.commit(self.stage(rows), receipts))

    def apply_changes(
        self,
        rows: DataFrame,
        key: Sequence[str],
        replacing: DataFrame | None = None,
        receipts: CommitMetadata | None = None,
    ) -> None:
        """Upsert full rows on a non-null key, writing only those rows as a change set.

        Keys in ``replacing`` are deleted unless they also appear in ``rows``.
        """
        current = self.current()
        if current is None:
            self.commit(self.stage(rows), receipts)
            return

        changes = rows.withColumn(_DELETED, F.lit(False))
        if replacing is not None:
            tombstones = replacing.select(*key).withColumn(_DELETED, F.lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        folder = self._write(
            changes.withColumn(_SEQUENCE, F.lit(len(current.change_folders)))
        )
        staged = replace(
            current,
            version=next_version(current),
            key=list(key),
            change_folders=[*current.change_folders, folder],
        )
        if len(staged.change_folders) > MAX_CHANGE_SETS:
            staged = replace(
                staged, folder=self._write(self.read(staged)), change_folders=[]
            )
        self.commit(staged, receipts)

    def _load(self, name: str) -> Snapshot:
        return Snapshot(**json.loads(self._versions.read_text(name)))

    def _scan(self, schema: StructType, *folders: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{f}" for f in folders)
        )

    def _write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        folder = f"data/{uuid4().hex}"
        rows.write.parquet(
            f"{self.path}/{folder}", partitionBy=list(partition_by) or None
        )
        return folder


def next_version(current: Snapshot | None) -> int:
    """Return the table's next version number, starting at 1."""
    return current.version + 1 if current else 1
