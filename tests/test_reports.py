"""Tests for report edge cases, using synthetic rows and hand-computed expected results."""

import re
from datetime import date, datetime

import pytest
from caseload.quality.links import broken_link_audit
from caseload.reports import contract_parts
from tests.support import to_multiset, collect_by_key, write_tables


def make_charge(case_id, amount, paid_on, created_at=None):
    return {
        "case_id": case_id,
        "amount": amount,
        "payment_status": "COMPLETED",
        "paid_on": paid_on,
        "created_at": created_at or paid_on,
    }


def screening(review_id, submission_id, **fields):
    qualified_fields = {"stage": "screening", "intake_result_id": 1}
    return {
        "id": review_id,
        "submission_id": submission_id,
        **qualified_fields,
        **fields,
    }


def test_current_status_considers_only_latest_timeline_entry(spark, tmp_path):
    filed = {"activity": "FILED", "instant": datetime(2024, 1, 1)}
    timelines = {
        1: [filed, {"activity": None, "instant": datetime(2024, 2, 1)}],
        2: [{"activity": "UNDATED", "instant": None}, filed],
        3: [filed, {**filed, "activity": None}, {**filed, "activity": "DENIED"}],
        4: [],
    }
    cases = [
        {"id": n, "case_status": "OPEN", "timeline": entries}
        for n, entries in timelines.items()
    ]
    statuses_df = contract_parts.case_current_status(
        spark, write_tables(tmp_path, legacy_cases=cases)
    )
    expected = {1: "OPEN", 2: "UNDATED", 3: "DENIED", 4: "OPEN"}
    assert collect_by_key(statuses_df, "case_id", "case_status") == expected


def test_first_submission_considers_only_lowest_submission_id(spark, tmp_path):
    before_open, opened_at, after_open = (
        datetime(2023, month, 1) for month in (1, 2, 3)
    )
    data_dir = write_tables(
        tmp_path,
        legacy_cases=[{"id": 1, "client": '{"id": "3"}', "created_at": opened_at}],
        people=[{"id": 3}],
        submissions=[
            {"id": 1, "person_id": 3, "form_filled_date": after_open},
            {"id": 2, "person_id": 3, "form_filled_date": before_open},
        ],
    )
    result_df = contract_parts.case_first_submission(spark, data_dir)
    assert to_multiset(result_df) == {(1, 3, None, None, before_open): 1}


def max_operator_output_rows(plan):
    metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    child_maxima = (
        max_operator_output_rows(children.apply(n)) for n in range(children.size())
    )
    return max([metric.get().value() if metric.isDefined() else 0, *child_maxima])


def test_client_id_must_be_integer_or_digit_string(spark, tmp_path):
    raw_ids = ["7", '"007"', "-7", '"+7"', '"-7"', '" 7"', '"٧"', "7.5", "8"]
    cases = [
        {"id": n, "client": f'{{"id": {raw_id}}}'} for n, raw_id in enumerate(raw_ids)
    ]
    data_dir = write_tables(
        tmp_path, legacy_cases=cases, people=[{"id": 7}, {"id": -7}]
    )
    person_id_by_case = collect_by_key(
        contract_parts.case_client_profiles(spark, data_dir), "case_id", "person_id"
    )
    assert person_id_by_case == dict(
        enumerate([7, 7, -7, None, None, None, None, None, None])
    )
    audit = collect_by_key(
        broken_link_audit(spark, data_dir), "link", "null_rows", "orphan_rows"
    )
    assert audit["legacy_cases.client"] == (5, 1)
