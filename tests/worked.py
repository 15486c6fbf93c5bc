"""Test helpers for defining a job's input and expected output as inline text tables.

The first line of each table is the header. Values are whitespace-delimited with shell-style
quoting, and a standalone ``.`` represents null.
"""

import shlex
from collections import Counter

import pyarrow as pa

from caseload.sources.schemas import TABLES
from tests.support import to_arrow_type, write_tables


def _rows(text, get_type):
    header, *rows = (shlex.split(line) for line in text.strip().splitlines())
    return [
        {
            name: _parse_cell(cell, get_type(name))
            for name, cell in zip(header, row, strict=True)
        }
        for row in rows
    ]


def _parse_cell(cell, arrow_type):
    if pa.types.is_timestamp(arrow_type):
        arrow_type = pa.timestamp("us")
    return None if cell == "." else pa.scalar(cell).cast(arrow_type).as_py()


class ExampleDataset:
    """Input tables written to a test data directory.

    Pass each table as inline text, or as a list of dicts if it has nested columns.
    """

    def __init__(self, spark, folder, **tables):
        def to_rows(table_name, data):
            if not isinstance(data, str):
                return data
            return _rows(data, lambda column: to_arrow_type(TABLES[table_name][column]))

        self._spark = spark
        self._data_dir = write_tables(
            folder, **{n: to_rows(n, data) for n, data in tables.items()}
        )

    def run(self, job):
        return job(self._spark, self._data_dir).toArrow()

    def expect(self, job, *expected_tables):
        """Assert that the job returns exactly the expected rows, ignoring order.

        Wide results can be split across several expected tables, each with a subset of columns.
        """
        result = self.run(job)
        for expected_table in expected_tables:
            expected = _rows(
                expected_table, lambda column: result.schema.field(column).type
            )
            actual = result.select(list(expected[0])).to_pylist()
            actual, expected = (
                Counter(tuple(r.values()) for r in rs) for rs in (actual, expected)
            )
            assert (
                actual == expected
            ), f"extra: {actual - expected}, missing: {expected - actual}"
