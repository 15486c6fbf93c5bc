"""Tests for snapshots, scratch storage, export files and databases."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from caseload.finance.billing_snapshot import publish_billing_snapshot, publish_by_month
from caseload.sources import crm_export, scratch, snapshots
from caseload.sources.files import Folder
from caseload.sources.schemas import TABLES
from caseload.sources.snapshots import SnapshotTable
from caseload.sources.warehouse import Warehouse, read_table
from tests.support import (
    to_multiset,
    collect_by_key,
    page,
    stopping_at_commit,
    write_tables,
)


@pytest.fixture
def table(spark, tmp_path):
    return SnapshotTable(spark, str(tmp_path / "table"))


@pytest.mark.parametrize("name", TABLES)
def test_declared_schemas_match_parquet_schemas(spark, sample_dir, name):
    parquet_df = spark.read.parquet(f"{sample_dir}/{name}.parquet")
    assert read_table(spark, sample_dir, name).dtypes == parquet_df.dtypes


def test_staged_rows_are_invisible_until_committed(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    first_version_df = table.publish(spark.range(3), {"job": {"rows": 3}})
    staged = table.stage(spark.range(5))
    assert table.read().count() == 3

    table.commit(staged)
    assert (table.read().count(), first_version_df.count()) == (5, 3)
    assert [snapshot.version for snapshot in table.history()] == [1, 2]
    assert table.receipt("job") == {"rows": 3} and table.receipt("other") == {}


def test_failed_write_preserves_previous_version(spark, table):
    table.publish(spark.range(3))
    with pytest.raises(Exception, match="bad row"):
        table.publish(
            spark.range(100).selectExpr("IF(id < 99, id, raise_error('bad row')) AS id")
        )
    assert table.read().count() == 3
    assert table.publish(spark.range(4)).count() == 4


def test_commit_is_rejected_after_concurrent_write(spark, table):
    stale_snapshot = table.stage(spark.range(5))
    table.publish(spark.range(3))
    with pytest.raises(RuntimeError, match="in the meantime"):
        table.commit(stale_snapshot)
    assert table.read().count() == 3


def test_apply_changes_upserts_deletes_and_compacts(spark, table, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_CHANGE_SETS", 2)

    def make_df(start, end, value):
        return spark.range(start, end).withColumn("value", F.lit(value))

    table.apply_changes(make_df(0, 4, "a"), ["id"])
    table.apply_changes(make_df(1, 2, "b"), ["id"], replacing=spark.range(3))
    assert collect_by_key(table.read(), "id", "value") == {1: "b", 3: "a"}
    table.apply_changes(make_df(0, 1, "c"), ["id"])
    assert len(table.current().change_folders) == 2
    table.apply_changes(make_df(3, 5, "d"), ["id"], replacing=spark.range(1, 2))
    assert not table.current().change_folders
    assert collect_by_key(table.read(), "id", "value") == {0: "c", 3: "d", 4: "d"}


def test_control_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first ñ")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert (
        folder.names("*.json") == ["1.json"] and folder.read_text("1.json") == "first ñ"
    )


def test_billing_snapshot_is_complete_and_idempotent(spark, odd_dir, tmp_path):
    manifest = to_multiset(publish_billing_snapshot(spark, odd_dir, tmp_path))
    with stopping_at_commit("billing_snapshot"):
        publish_billing_snapshot(spark, odd_dir, tmp_path)
    assert to_multiset(publish_billing_snapshot(spark, odd_dir, tmp_path)) == manifest

    warehouse = Warehouse(spark, odd_dir, tmp_path)
    table = warehouse.table("billing_snapshot")
    billing_df = warehouse["billing"]
    published_df = table.read().drop("paid_month")
    assert (
        published_df.count() == billing_df.count()
        and billing_df.exceptAll(published_df).isEmpty()
    )
    assert Path(table.path, table.current().folder, "paid_month=none").is_dir()


def test_incomplete_billing_snapshot_is_not_published(
    spark, odd_dir, table, monkeypatch
):
    original_stage = table.stage
    monkeypatch.setattr(
        table, "stage", lambda df, **options: original_stage(df.limit(5), **options)
    )
    with pytest.raises(RuntimeError, match="not published"):
        publish_by_month(read_table(spark, odd_dir, "billing"), table)
    assert table.current() is None


def test_scratch_tables_are_written_to_configured_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_read_records_supports_custom_json_keys(spark, tmp_path):
    json_keys = {
        "id": "Id",
        "created_date": "Created At",
        "intake": "Lead",
        "account_id": "Id",
    }
    record = {
        "Id": "b",
        "Created At": "2024-05-06T07:00:00.000-0600",
        "Lead": {"Id": "a"},
    }
    data_dir = write_tables(tmp_path, crm_pages=[page(1, "bridge", record)])
    layout = replace(crm_export.BRIDGE, json_keys=json_keys)
    records_df = crm_export.read_records(
        read_table(spark, data_dir, "crm_pages"), layout
    )
    assert collect_by_key(
        records_df, "id", "account_id", "created_date", "has_intake"
    ) == {"b": ("a", datetime(2024, 5, 6, 13), True)}
