"""Test helpers for building small tables and comparing results with reference SQL."""

import importlib
import importlib.util
import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caseload.sources.schemas import TABLES
from caseload.sources.snapshots import SnapshotTable

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
}


def to_arrow_type(spark_type):
    if spark_type in _ARROW_TYPES:
        return _ARROW_TYPES[spark_type]
    fields = (
        spark_type.removeprefix("array<struct<").removesuffix(">>").replace("`", "")
    )
    pairs = (field.split() for field in fields.split(", "))
    return pa.list_(pa.struct([(name, _ARROW_TYPES[dtype]) for name, dtype in pairs]))


def append_rows(data_dir, table_name, rows):
    """Append dict rows to an input table as a new Parquet file. Missing columns are null."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [(column, to_arrow_type(dtype)) for column, dtype in TABLES[table_name].items()]
    )
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"{uuid4().hex}.parquet"
    )


def write_tables(data_dir, **tables):
    """Create a data directory with the given rows. Unspecified tables are written empty."""
    for name in TABLES:
        append_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def page(page_id, crm_object, *records, body=None):
    """Build a ``crm_pages`` row from the records, or from ``body`` if provided."""
    if body is None:
        body = json.dumps({"totalSize": len(records), "records": records})
    fetched_at = datetime(2025, 2, 1 + page_id % 3)
    return {
        "page_id": page_id,
        "crm_object": crm_object,
        "fetched_at": fetched_at,
        "body": body,
    }


def run_sql(data_dir, query):
    """Run a DuckDB query against a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def get_reference_sql(job):
    """Return a job's reference query from its sibling ``_sql`` module, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def _comparable(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(map(_comparable, value.values()))
    return value


def to_multiset(data):
    """Convert a DataFrame or Arrow table to a multiset of tuples."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return Counter(map(_comparable, table.to_pylist()))


def collect_by_key(df, key, *columns):
    """Collect a DataFrame into a dict mapping each unique key to a column value or tuple of values."""
    rows = df.select(key, *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows), f"{key} is not unique"
    return result


def assert_matches_sql(df, data_dir, query):
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"extra: {extra[:3]}, missing: {missing[:3]}"


def get_physical_plan(df):
    """Return a DataFrame's physical plan, which is the final plan if it has been executed."""
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df):
    """Return the fraction of a DataFrame's rows in its largest partition."""
    partition_sizes = to_multiset(
        df.select(F.spark_partition_id(), F.hash(*df.columns)).toArrow().select([0])
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def stopping_at_commit(table_name):
    """Inject a failure just before a commit to the given table and assert that the block raises."""
    original_commit = SnapshotTable.commit

    def commit_or_fail(table, *args):
        if Path(table.path).name == table_name:
            raise RuntimeError("stopped by the test")
        return original_commit(table, *args)

    with patch.object(SnapshotTable, "commit", commit_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
