"""Tests for loading a folder of synthetic export files, including corrupt ones."""

import json
from pathlib import Path

from caseload.sources.warehouse import Warehouse
from caseload.sync.export_folder import UNIDENTIFIED_TABLE, load_export_folder
from tests.support import to_multiset, collect_by_key, write_tables


def body(*records):
    return json.dumps({"records": records}, indent=1)


def matter(record_id, status=None, open_date="2024-12-01"):
    return {"id": record_id, "open_date": open_date, "client": {}, "status": status}


def test_load_reconciles_all_pages_and_records(spark, tmp_path):
    jsonl_page = {
        "page_id": 10,
        "crm_object": "matter",
        "body": body(matter("new", "later")),
    }
    page_9_records = [
        matter("new"),
        matter("old", "changed"),
        matter(""),
        matter("old", "x", "2020-01-01"),
    ]
    files = {
        "matter 9.json": body(*page_9_records),
        "more.jsonl": f"{json.dumps(jsonl_page)}\n\n{{cut off\n",
        "intake/9.json": body(),
        "intake-11.json": "",
        "matter-12.json": '{"records": [',
        "matter-13.json.gz": "not compressed",
        "bridge-14.json": body({"id": "b"}),
        "notes.txt": "no page",
    }
    (tmp_path / "pages" / "intake").mkdir(parents=True)
    for name, text in files.items():
        (tmp_path / "pages" / name).write_text(text)
    data_dir = write_tables(
        tmp_path / "data", matters=[{"id": "old"}, {"id": "untouched"}]
    )
    warehouse = Warehouse(spark, data_dir, tmp_path / "target")

    def load_and_verify():
        pages_dir = str(tmp_path / "pages")
        page_stats = to_multiset(
            load_export_folder(
                spark, data_dir, warehouse.target_dir, pages_dir=pages_dir
            )
        )
        statuses = collect_by_key(warehouse["matters"], "id", "status")
        assert statuses == {"old": "changed", "new": "later", "untouched": None}
        return page_stats

    def get_quarantine_reasons(table_name):
        rows = warehouse.table(table_name).read().collect()
        return {Path(row.file).name: row.reason for row in rows}

    # Columns: page, object, readable, then record counts (total, rejected, filtered, superseded, inserted, updated).
    assert load_and_verify() == {
        (9, "matter", True, 4, 1, 1, 1, 0, 1): 1,
        (10, "matter", True, 1, 0, 0, 0, 1, 0): 1,
        (9, "intake", True, 0, 0, 0, 0, 0, 0): 1,
        (11, "intake", False, 0, 0, 0, 0, 0, 0): 1,
        (12, "matter", False, 0, 0, 0, 0, 0, 0): 1,
        (13, "matter", False, 0, 0, 0, 0, 0, 0): 1,
    }
    assert get_quarantine_reasons("sync_matters_quarantine") == {
        "matter%209.json": "missing_id",
        "matter-12.json": "unreadable_page",
        "matter-13.json.gz": "unreadable_page",
    }
    assert get_quarantine_reasons(UNIDENTIFIED_TABLE).keys() == {
        "more.jsonl",
        "notes.txt",
    }
    assert (10, "matter", True, 1, 0, 0, 0, 0, 1) in load_and_verify()
