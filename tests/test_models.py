"""Tests for model accuracy on held-out data and for target leakage."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from caseload import sql_fragments as sql
from caseload.models import conversion, departments, dropout, pricing, segments
from caseload.models.training import load_model
from caseload.session import session_conf
from caseload.sources.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.support import to_multiset, collect_by_key, run_sql, write_tables


def columns(df, *names):
    table = df.toArrow()
    return (np.array(table[name].to_pylist(), dtype=float) for name in names)


def area_under_roc(labels, scores):
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    negatives_below = (
        sum(np.searchsorted(negatives, positives, side) for side in ("left", "right"))
        / 2
    )
    return negatives_below.mean() / len(negatives)


# Reference SQL for the rows each job returns, excluding prediction columns.
SCORED_ROWS = {
    conversion.predict_consultation_conversion: f"""
        SELECT id AS decision_id, submission_id, {sql.IS_CONTRACT} AS converted
        FROM {sql.FINAL_DECISIONS}
        WHERE submission_id IS NOT NULL AND status_id IS NOT NULL
          AND decided_at >= TIMESTAMPTZ '2024-05-01 00:00:00+00'
        """,
    pricing.estimate_contract_price: f"""
        SELECT id AS decision_id, contract_price FROM decisions
        WHERE {sql.IS_CONTRACT} AND contract_price > 0 AND len(case_numbers) > 0
          AND decided_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
        """,
    departments.infer_missing_department: """
        SELECT id AS matter_id, department FROM matters
        WHERE coalesce(department, '') = '' OR open_date IS NULL OR open_date >= DATE '2024-11-15'
        """,
    dropout.predict_payment_dropout: f"""
        SELECT id AS case_id,
               NOT EXISTS (FROM {sql.COMPLETED} b
                           WHERE b.case_id = id AND paid_on >= c.created_at + INTERVAL 60 DAY
                             AND paid_on < c.created_at + INTERVAL 150 DAY) AS dropped_out
        FROM legacy_cases c
        WHERE created_at >= TIMESTAMP '2023-10-01' AND created_at < TIMESTAMP '2024-09-01'
        """,
    segments.segment_paying_cases: f"""
        SELECT case_id, count(*) AS attempts,
               {sql.total("if(payment_status = 'COMPLETED', amount, NULL)")} AS paid_total,
               avg(if(payment_status = 'FAILED', 1, 0)) AS failed_share
        FROM {sql.CHARGES} WHERE case_id IS NOT NULL GROUP BY case_id
        """,
}


@pytest.mark.parametrize("job", SCORED_ROWS)
def test_scored_rows_match_reference_sql(spark, odd_dir, job):
    expected = run_sql(odd_dir, SCORED_ROWS[job])
    assert expected.num_rows > 0
    assert to_multiset(
        job(spark, odd_dir).select(*expected.schema.names)
    ) == to_multiset(expected)


def test_conversion_model_meets_auc_and_calibration_targets(spark, large_dir, tmp_path):
    scored_df = conversion.predict_consultation_conversion(spark, large_dir, tmp_path)
    labels, scores = columns(scored_df, "converted", "probability")
    assert area_under_roc(labels, scores) >= 0.66
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.05)
    assert load_model(
        Warehouse(spark, large_dir, tmp_path), conversion.MODEL_NAME
    ).stages


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_dropout_model_meets_auc_and_calibration_targets(spark, data_root, scale):
    scored_df = dropout.predict_payment_dropout(spark, data_root / scale)
    labels, scores = columns(scored_df, "dropped_out", "probability")
    assert area_under_roc(labels, scores) >= 0.82
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.08)


def test_price_mae_is_at_most_half_of_median_baseline(spark, large_dir):
    scored_df = pricing.estimate_contract_price(spark, large_dir)
    actual, predicted = columns(scored_df, "contract_price", "predicted_price")
    training_median_sql = """
    SELECT median(contract_price)::DOUBLE FROM decisions
    WHERE status_id IN (1, 5, 6) AND contract_price > 0 AND len(case_numbers) > 0
      AND decided_at < TIMESTAMPTZ '2024-02-01 00:00:00+00'"""
    ((median,),) = to_multiset(run_sql(large_dir, training_median_sql))
    assert np.abs(actual - predicted).mean() <= np.abs(actual - median).mean() / 2


def test_department_model_meets_accuracy_target(spark, large_dir):
    labelled_df = departments.infer_missing_department(spark, large_dir).filter(
        "department <> ''"
    )
    (is_correct,) = columns(
        labelled_df.selectExpr("department = predicted_department AS right"), "right"
    )
    assert len(is_correct) >= 500 and is_correct.mean() >= 0.9


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_root, scale):
    cases_df = segments.segment_paying_cases(spark, data_root / scale)
    attempts, paid_total, failed_share, segment = columns(
        cases_df, *cases_df.columns[1:]
    )
    features = np.column_stack(
        [np.log1p(attempts), np.log1p(paid_total.clip(0)), failed_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    within_cluster_sse = sum(
        features[segment == n].var(axis=0).sum() * (segment == n).sum()
        for n in range(5)
    )
    assert set(segment) == set(range(5))
    assert within_cluster_sse <= 0.36 * (features**2).sum()


def test_segments_do_not_depend_on_partitioning(spark, odd_dir):
    expected = to_multiset(segments.segment_paying_cases(spark, odd_dir))
    conf = {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    with session_conf(spark, conf):
        assert to_multiset(segments.segment_paying_cases(spark, odd_dir)) == expected


def test_identical_cases_share_one_segment(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, billing=[{"case_id": n, "amount": 5.0} for n in (1, 2, None)]
    )
    cases_df = segments.segment_paying_cases(spark, data_dir)
    assert collect_by_key(cases_df, "case_id", "segment") == {1: 0, 2: 0}


def turn_later_decisions_into_contracts(tables):
    for row in tables["decisions"]:
        if row["decided_at"] and row["decided_at"] >= conversion.TRAIN_BEFORE.replace(
            tzinfo=UTC
        ):
            row["status_id"] = row["status_id"] and 1


def raise_later_prices(tables):
    for row in tables["decisions"]:
        if row["decided_at"] and row["decided_at"] >= pricing.TRAIN_BEFORE.replace(
            tzinfo=UTC
        ):
            row["contract_price"] = (row["contract_price"] or Decimal(0)) * 3


def rename_later_departments(tables):
    for row in tables["matters"]:
        if (row["open_date"] or date.max) >= departments.TRAIN_BEFORE:
            row["department"] = "Tax"


def let_later_cases_pay_on(tables):
    for case in tables["legacy_cases"]:
        if case["created_at"] and case["created_at"] >= dropout.TRAIN_BEFORE:
            before_cutoff, at_cutoff = (
                case["created_at"] + timedelta(days=days) for days in (59, 60)
            )
            charge = {"case_id": case["id"], "payment_status": "COMPLETED"}
            tables["billing"] += [
                {**charge, "paid_on": at_cutoff, "created_at": before_cutoff},
                {**charge, "paid_on": before_cutoff, "created_at": at_cutoff},
            ]


@pytest.mark.parametrize(
    "job, change_outcomes, upper_limit",
    [
        (
            conversion.predict_consultation_conversion,
            turn_later_decisions_into_contracts,
            1,
        ),
        (pricing.estimate_contract_price, raise_later_prices, 1e9),
        (departments.infer_missing_department, rename_later_departments, 1),
        (dropout.predict_payment_dropout, let_later_cases_pay_on, 1),
    ],
)
def test_edge_case_rows_are_scored_without_target_leakage(
    spark, odd_dir, tmp_path, job, change_outcomes, upper_limit
):
    tables = make_edge_case_tables(seed=1)
    change_outcomes(tables)
    scored_df, rescored_df = (
        job(spark, path) for path in (odd_dir, write_tables(tmp_path, **tables))
    )
    assert to_multiset(scored_df) != to_multiset(rescored_df)

    key_column = scored_df.columns[0]
    score_column = scored_df.columns[-1]
    scores = collect_by_key(scored_df, key_column, score_column)
    assert all(0 <= value <= upper_limit for value in scores.values())
    assert collect_by_key(rescored_df, key_column, score_column) == scores


@pytest.mark.parametrize(
    "job",
    [
        conversion.predict_consultation_conversion,
        pricing.estimate_contract_price,
        departments.infer_missing_department,
        segments.segment_paying_cases,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).isEmpty()


def make_priced_decision(decision_id, case_type_id, price, year):
    contract_fields = {
        "status_id": 1,
        "case_numbers": [{"case_number": "1-1"}],
        "case_type_id": case_type_id,
    }
    decided_at = datetime(year, 1, 1, tzinfo=UTC)
    return {
        "id": decision_id,
        "contract_price": Decimal(price),
        "decided_at": decided_at,
        **contract_fields,
    }


@pytest.mark.parametrize("kinds", [1500, 5000])
def test_price_model_handles_high_cardinality_case_types(spark, tmp_path, kinds):
    decisions = [
        make_priced_decision(
            year * kinds + case_type_id,
            case_type_id,
            1000 + 37 * (case_type_id % 200),
            year,
        )
        for case_type_id in range(kinds)
        for year in (2020, 2021, 2022, 2023, 2025)
    ]
    scored_df = pricing.estimate_contract_price(
        spark, write_tables(tmp_path, decisions=decisions)
    )
    actual, predicted = columns(scored_df, "contract_price", "predicted_price")
    assert len(actual) == kinds and predicted == pytest.approx(actual, rel=0.08)


def test_uses_fallback_price_without_training_data(spark, tmp_path):
    data_dir = write_tables(tmp_path, decisions=[make_priced_decision(1, 1, 123, 2025)])
    scored_df = pricing.estimate_contract_price(spark, data_dir)
    assert collect_by_key(scored_df, "decision_id", "predicted_price") == {
        1: pricing.FALLBACK_PRICE
    }
