"""Test that changes synced into the data directory are visible to all downstream jobs and views."""

from datetime import date

import pytest

from caseload.identity.master_records import client_master_records
from caseload.reports.business_review import archive_live_union, report_business_review
from caseload.streaming.payments import stream_month_end_deposits
from caseload.streaming.records import stream_sync_matters
from tests.support import to_multiset, page, write_tables


def write_pre_sync_tables(data_dir):
    existing_matter = {
        "id": "old",
        "open_date": date(2024, 12, 1),
        "client_full_name": "old",
    }
    exported_matter = {
        "id": "new",
        "open_date": "2024-12-02",
        "client_full_name": "new",
        "client": {},
    }
    pages = [page(1, "matter", {**exported_matter, "display_name": "7 - 1"})]
    return write_tables(data_dir, matters=[existing_matter], crm_pages=pages)


@pytest.fixture(scope="module")
def synced_dir(spark, tmp_path_factory):
    data_dir = write_pre_sync_tables(tmp_path_factory.mktemp("synced"))
    stream_sync_matters(spark, data_dir, data_dir)
    return data_dir


@pytest.mark.parametrize("own_target", [False, True])
@pytest.mark.parametrize(
    "job, column",
    [
        (report_business_review, "crm_account_id"),
        (archive_live_union, "case_ref"),
        (stream_month_end_deposits, "matter_id"),
        (stream_sync_matters, "id"),
        (client_master_records, "full_name"),
    ],
)
def test_job_output_includes_synced_matter(
    spark, synced_dir, tmp_path, job, column, own_target
):
    result_df = job(spark, synced_dir, tmp_path if own_target else None)
    assert to_multiset(result_df.select(column)) == {("old",): 1, ("new",): 1}
