"""Tests for the sync and repair jobs on synthetic records: results, audit metadata and restarts."""

import json
from datetime import date
from decimal import Decimal

import pytest

from caseload.quality.export import quarantine_crm_records
from caseload.reports.contract_parts import contracts_from_matters
from caseload.sources.crm_export_sql import PAGES
from caseload.sources.warehouse import MAINTAINED_TABLES, Warehouse
from caseload.sync.nightly import STEPS, nightly_refresh
from tests.support import to_multiset, run_sql, stopping_at_commit

RECENT_TIMESTAMP = "2025-01-02T03:04:05.000+0000"


def intake(record_id, **fields):
    eligible_fields = {
        "specialist_id": "u",
        "client_status": "Consulted",
        "created_date": RECENT_TIMESTAMP,
    }
    return {"id": record_id, **eligible_fields, **fields}


def matter(record_id, **fields):
    return {"id": record_id, "open_date": "2024-12-01", "client": {}, **fields}


def make_payment(payment_id, matter_id, amount, payment_date):
    return {
        "id": payment_id,
        "matter_id": matter_id,
        "amount": amount and Decimal(amount),
        "payment_date": payment_date,
        "status": "Success",
        "invoice_type": "Matter Fee",
    }


def test_every_record_is_either_accepted_or_quarantined(spark, odd_dir, tmp_path):
    quarantine_crm_records(spark, odd_dir, tmp_path)
    warehouse = Warehouse(spark, odd_dir, tmp_path)
    output_rows = [
        row
        for name in ("crm_accepted", "crm_quarantine")
        for row in warehouse.table(name).read().filter("record_no > 0").collect()
    ]
    exported_pages = run_sql(
        odd_dir, f"SELECT page_id, records FROM {PAGES} WHERE crm_object <> 'note'"
    )
    expected = {
        (row["page_id"], record_no): json.loads(record)
        for row in exported_pages.to_pylist()
        for record_no, record in enumerate(row["records"] or [], start=1)
    }
    assert len(output_rows) == len(expected)
    assert {
        (row.page_id, row.record_no): json.loads(row.raw_json) for row in output_rows
    } == expected


@pytest.fixture(scope="module")
def undisturbed_night(spark, odd_dir, tmp_path_factory):
    warehouse = Warehouse(spark, odd_dir, tmp_path_factory.mktemp("night"))
    audit = to_multiset(nightly_refresh(spark, odd_dir, warehouse.target_dir))
    return (
        warehouse,
        audit,
        {name: to_multiset(warehouse[name]) for name in MAINTAINED_TABLES},
    )


def test_resumed_nightly_refresh_matches_uninterrupted_run(
    spark, odd_dir, tmp_path, undisturbed_night
):
    _, expected_audit, expected_tables = undisturbed_night
    warehouse = Warehouse(spark, odd_dir, tmp_path)
    with stopping_at_commit("matters"):
        nightly_refresh(spark, odd_dir, tmp_path)
    assert to_multiset(warehouse["matters"]) == to_multiset(
        Warehouse(spark, odd_dir)["matters"]
    )
    assert warehouse.table("sync_month_end_deposits_outcomes").current() is None
    for table_name in ("repair_addresses_outcomes", "run_log"):
        with stopping_at_commit(table_name):
            nightly_refresh(spark, odd_dir, tmp_path)

    assert to_multiset(nightly_refresh(spark, odd_dir, tmp_path)) == expected_audit
    assert {
        name: to_multiset(warehouse[name]) for name in MAINTAINED_TABLES
    } == expected_tables
    assert [warehouse.table(name).current().version for name in MAINTAINED_TABLES] == [
        1,
        2,
        2,
    ]
    assert all(warehouse.table(step.quarantine).current() for step in STEPS)


def test_nightly_refresh_is_idempotent(spark, odd_dir, undisturbed_night):
    warehouse, _, expected_tables = undisturbed_night
    audit_df = nightly_refresh(spark, odd_dir, warehouse.target_dir)
    assert to_multiset(audit_df.select("rows_inserted", "rows_changed")) == {(0, 0): 5}
    assert {
        name: to_multiset(warehouse[name]) for name in MAINTAINED_TABLES
    } == expected_tables

    assert to_multiset(
        nightly_refresh(spark, odd_dir, warehouse.target_dir, run_id="run-2")
    ) == to_multiset(audit_df)
    assert to_multiset(warehouse.table("run_log").read().select("run_id")) == {
        ("run-1",): 5,
        ("run-2",): 5,
    }
