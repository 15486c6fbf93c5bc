"""Tests that streaming jobs match their reference SQL regardless of arrival order or restarts."""

import os
from datetime import date
from pathlib import Path

import pytest

from caseload.extracts.loading_sql import REJECTED_MATTER_RECORDS
from caseload.sources import snapshots
from caseload.sources.warehouse import Warehouse
from caseload.streaming import leads, payments, records
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    append_rows,
    get_reference_sql,
    stopping_at_commit,
    write_tables,
)

# Each entry is (job, streaming source tables, output table whose commit is interrupted).
STREAMS = [
    (records.stream_sync_intakes, ["crm_pages"], "intakes"),
    (records.stream_sync_matters, ["crm_pages"], "matters"),
    (payments.stream_daily_receipts, ["billing"], "daily_receipts"),
    (
        payments.stream_month_end_deposits,
        ["crm_payments", "matters"],
        "monthly_fee_payments",
    ),
    (leads.stream_latest_decision, ["decisions"], "lead_outcomes"),
    (
        leads.stream_screening_deadline,
        ["submissions", "lead_reviews"],
        "calls_awaiting_form",
    ),
    (leads.stream_submission_bursts, ["submissions"], "submission_bursts"),
]


def remove_last_commit(target_dir, job):
    """Delete the last checkpoint commit to simulate a crash right after the batch was written."""
    commits_dir = Path(target_dir, "checkpoints", job.__name__, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job, arriving, stop_at", STREAMS, ids=[s[0].__name__ for s in STREAMS]
)
def test_handles_late_data_restarts_and_replayed_batches(
    spark, tmp_path, monkeypatch, job, arriving, stop_at
):
    monkeypatch.setattr(snapshots, "MAX_CHANGE_SETS", 2)
    tables = make_edge_case_tables(seed=2)
    target_dir = tmp_path / "target"
    batches = [{name: tables[name][n::4] for name in arriving} for n in range(4)]
    data_dir = write_tables(tmp_path / "data", **{**tables, **batches[0]})

    def append_batch(batch):
        for name, rows in batch.items():
            append_rows(data_dir, name, rows)

    job(spark, data_dir, target_dir)
    remove_last_commit(target_dir, job)
    append_batch(batches[1])
    with stopping_at_commit(stop_at):
        job(spark, data_dir, target_dir)
    append_batch(batches[2])
    append_batch(batches[3])
    result_df = job(spark, data_dir, target_dir, files_per_batch=1)

    assert_matches_sql(result_df, data_dir, get_reference_sql(job))
    if job is records.stream_sync_matters:
        quarantine = Warehouse(spark, data_dir, target_dir).table(
            "stream_sync_matters_quarantine"
        )
        assert_matches_sql(quarantine.read(), data_dir, REJECTED_MATTER_RECORDS)


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    rows = make_edge_case_tables(seed=2)["billing"]
    job = payments.stream_daily_receipts
    data_dir = write_tables(tmp_path / "data", billing=rows[:50])
    target_dir = tmp_path / "target"
    job(spark, data_dir, target_dir)

    billing_dir = Path(data_dir, "billing.parquet")
    existing_files = set(billing_dir.iterdir())
    append_rows(data_dir, "billing", rows[50:])
    (late_file,) = set(billing_dir.iterdir()) - existing_files
    os.utime(late_file, (1e9, 1e9))
    assert_matches_sql(
        job(spark, data_dir, target_dir), data_dir, get_reference_sql(job)
    )
