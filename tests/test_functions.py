"""Test column functions and business rules against hand-computed expected values.

All names, phone numbers and malformed strings are synthetic test data.
"""

from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from caseload.functions import dates, money, parsing, rules, text
from caseload.settings import OFFICE_LAUNCHES


@pytest.fixture
def check(spark):
    """Assert that an expression maps each input (a scalar or tuple) to its expected value."""

    def assert_expression(expression, schema, cases):
        inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
        results = (
            spark.createDataFrame(inputs, schema)
            .coalesce(1)
            .select(expression)
            .collect()
        )
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_expression


def test_join_strict_returns_null_if_any_part_is_null(check):
    cases = {("Ana", "Ruiz"): "Ana Ruiz", ("Ana", ""): "Ana ", ("Ana", None): None}
    check(text.join_strict(" ", "a", "b"), "a string, b string", cases)


def test_record_url_returns_null_for_null_id(check):
    check(text.record_url("/m/", "x", "/view"), "x long", {7: "/m/7/view", None: None})


def test_extracts_case_number_from_display_name(check):
    cases = {
        "12 - 3 - Ruiz": "12 - 3",
        " 12  -  3": "12 - 3",
        "12": "12 - ",
        None: None,
    }
    check(text.display_case_number("x"), "x string", cases)


def test_trims_only_leading_and_trailing_dashes(check):
    check(
        text.trim_dashes("x"), "x string", {"--A-1-": "A-1", "A-1- ": "A-1- ", "-": ""}
    )


def test_strips_only_trailing_two_digit_code(check):
    cases = {"U-visa 02": "U-visa", "T\t04": "T", "U 123": "U 123", "U 02\n": "U 02\n"}
    check(text.strip_code_suffix("x"), "x string", cases)


def test_phone_key_uses_last_ten_ascii_digits(check):
    cases = {
        "+1 (555) 010-0001": "5550100001",
        "55501": None,
        "000-000-0000": None,
        "٥٥٥٠١٠٠٠٠١": None,
    }
    check(text.valid_phone_key("x"), "x string", cases)


def test_strip_checksum_removes_last_three_characters(check):
    check(
        text.strip_checksum("x"),
        "x string",
        {"abcdeXYZ": "abcde", "ab": "", None: None},
    )


def test_contains_any_matches_substrings_case_insensitively(check):
    cases = {"Ana Testa": True, "TRAINING 1": True, "Ana Ruiz": False, None: False}
    check(text.contains_any("x", ["test", "train"]), "x string", cases)


def test_parse_money_text(check):
    cases = {
        "$1,234.50": Decimal("1234.50"),
        " -$5.005 ": Decimal("-5.01"),
        "n/a": None,
        "1e3": None,
        "": None,
        "9" * 17: None,
        "9" * 300_000 + " and more": None,
    }
    check(parsing.parse_money_text("x"), "x string", cases)


def test_parses_extracted_digits_as_long(check):
    cases = {"INT-0042": 42, "4-2": 42, "none": None, "9" * 20: None}
    check(parsing.parse_long(text.extract_digits("x")), "x string", cases)


def test_parse_int_accepts_zero_fractional_part(check):
    cases = {
        "44": 44,
        "44.0": 44,
        "44.5": None,
        ".0": None,
        " 44": None,
        str(2**31): None,
    }
    check(parsing.parse_int("x"), "x string", cases)


def test_parse_date_rejects_invalid_and_partial_dates(check):
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024": None,
        "2024-2-9": None,
    }
    check(parsing.parse_date("x"), "x string", cases)


def test_parse_instant_requires_offset_and_converts_to_utc(check):
    cases = {
        "2024-05-06T07:08:09.120-0600": datetime(2024, 5, 6, 13, 8, 9, 120000),
        "2024-03-10T02:30:00.000+0000": datetime(2024, 3, 10, 2, 30),
        "2024-05-06T07:08:09.000": None,
        "2024-05-06T24:00:00.000+0000": None,
        "pending": None,
    }
    check(parsing.parse_instant("x"), "x string", cases)


def test_json_field_reads_only_top_level_of_single_object(check):
    cases = {
        '{"id":7}': "7",
        '{"id":"7"}': "7",
        '{"id":null}': None,
        '{"a":{"id":7}}': None,
        '{"id":7': None,
        '{"id":7}]': None,
        '{"id":7},{"id":8}': None,
    }
    check(parsing.json_field("x", "id"), "x string", cases)


@pytest.mark.parametrize(
    "as_of, age", [(date(2025, 2, 28), 24), (date(2025, 3, 1), 25)]
)
def test_age_increments_on_march_first_for_leap_day_births(check, as_of, age):
    check(dates.age_years("x", as_of), "x date", {date(2000, 2, 29): age, None: None})


def test_local_date_ignores_daylight_saving(check):
    cases = {
        datetime(2024, 7, 1, 5, 30): date(2024, 6, 30),
        datetime(2024, 7, 1, 6): date(2024, 7, 1),
    }
    check(dates.local_date("x", "-06:00"), "x timestamp_ntz", cases)


def test_utc_literal_converts_timezone_aware_datetime(check):
    timestamp = datetime(2024, 7, 28, 9, tzinfo=timezone(timedelta(hours=-6)))
    check(dates.utc_literal(timestamp), "x int", {0: datetime(2024, 7, 28, 15)})


def test_to_cents_rounds_decimal_representation_half_up(check):
    rng = Random(0)
    amounts = [1.005, 2.675, -0.005, 0.004999, 1e13 + 0.01, 9e15]
    amounts += [
        rng.randrange(-(10**n), 10**n) / 1000 for n in range(2, 16) for _ in range(50)
    ]
    cases = {
        x: int((Decimal(repr(x)) * 100).to_integral(ROUND_HALF_UP)) for x in amounts
    }
    cases.update({float("inf"): None, float("nan"): None, 1e30: None, None: None})
    check(money.to_cents("x"), "x double", cases)


def test_deposit_credit_is_capped_at_amount_due(check):
    balance = F.array(
        money.deposit_credited("paid", "due"), money.deposit_remaining("paid", "due")
    )
    cases = {
        (100, 150): [100, 0],
        (100, None): [0, 100],
        (None, 50): [0, 0],
        (9, -1): [-1, 10],
    }
    check(balance, "due int, paid int", cases)


def test_bundle_is_counted_once(check):
    cases = {
        ("A-1", True): 100,
        ("A-1", None): 100,
        ("A-2", True): 0,
        ("A-2", False): 900,
        ("A-11", None): 0,
        (None, False): 0,
    }
    share = rules.bundle_share(F.lit(100), "number", "bundle", F.lit(900))
    check(share, "number string, bundle boolean", cases)


def test_first_case_only_keeps_amount_when_count_is_one_or_null(check):
    check(
        rules.first_case_only(F.lit(900), "n"), "n int", {1: 900, 2: 0, 0: 0, None: 900}
    )


def test_office_is_credited_from_launch_date(check):
    cases = {
        ("DAL", date(2023, 7, 7)): "VIRTUAL",
        ("DAL", date(2023, 7, 8)): "DAL",
        ("DAL", None): "VIRTUAL",
        ("SAT", None): "SAT",
        ("ELP", date(2025, 1, 1)): "VIRTUAL",
        (None, date(2025, 1, 1)): "VIRTUAL",
    }
    check(
        rules.credited_office("code", "day", OFFICE_LAUNCHES),
        "code string, day date",
        cases,
    )


def test_department_is_inferred_only_when_null(check):
    cases = {
        ("", "VAWA", None): "",
        (None, "VAWA", "T-visa"): "Family",
        (None, None, "U-visa 02"): "Removal",
        (None, None, "T-visa 02"): None,
    }
    check(rules.infer_department("d", "t", "s"), "d string, t string, s string", cases)


def test_intake_outcome_uses_first_matching_rule(check):
    cases = {
        (True, True, "Not converted"): (1, "Converted to contract"),
        (None, True, "Not converted"): (3, "Does not qualify"),
        (None, None, "Missed Consultation"): (4, "Missed Consultation"),
        (None, False, "Thinking"): (None, "Thinking"),
    }
    outcome = F.struct(*rules.intake_outcome(F.col("matter")))
    check(outcome, "matter boolean, dnq boolean, strategy_analyst_status string", cases)


def test_resolves_to_placeholder_when_only_short_id_matches(check):
    cases = {(None, 8): 8, (7, None): 999, (7, 8): 7, (None, None): None}
    check(rules.resolve_submission_id("s", "l", 999), "s long, l long", cases)
