"""Test finance jobs against hand-calculated results on synthetic data."""

from datetime import date
from decimal import Decimal

from caseload.finance import charges, receipts, trust
from caseload.finance.receivables import client_receivables
from caseload.reports.business_review import monthly_business_review


def test_deposit_aging(given):
    given(
        matters="""
            id      open_date   department  initial_deposit_total
            day0    2025-01-24  Family      100
            day30   2024-12-25  Family      100
            day31   2024-12-24  Family      100
            day60   2024-11-25  Family      100
            day61   2024-11-24  ''          100
            day90   2024-10-26  .           100
            day91   2024-10-25  Removal     100
            future  2025-01-25  Family      100
            undated .           Family      100
            free    2025-01-01  Family      0
            paid    2024-01-01  Family      100""",
        crm_payments="""
            id matter_id amount payment_date status    invoice_type
            1  day0      40     2025-01-24   SUCCESS   'matter fee'
            1  day0      40     2025-01-24   SUCCESS   'matter fee'
            2  day30     10     2025-01-25   Completed 'Matter Fee'
            3  day31     10     2025-01-01   Pending   'Matter Fee'
            4  day60     10     2025-01-01   Completed 'Filing Fee'
            5  day61     .      2025-01-01   Completed 'Matter Fee'
            6  day91     -5     2025-01-01   Completed 'Matter Fee'
            7  paid      150    2025-01-01   Completed 'Matter Fee'""",
    ).expect(
        trust.deposit_aging,
        """ department bucket matter_count outstanding oldest_days
            Family     0-30   2            160         30
            Family     31-60  2            200         60
            unknown    61-90  2            200         90
            Removal    91+    1            105         91""",
    )


def test_deposit_payoff_dates(given):
    given(
        matters="""
            id       open_date  initial_deposit_total
            refunded 2025-01-10 100
            same_day 2025-01-10 100
            early    2025-01-10 100
            undated  .          100
            silent   2025-01-10 100
            free     2025-01-10 0""",
        crm_payments="""
            id matter_id amount payment_date status  invoice_type
            1  refunded  60     2025-01-11   Success 'Matter Fee'
            1  refunded  60     2025-01-11   Success 'Matter Fee'
            2  refunded  40     2025-01-13   Success 'Matter Fee'
            3  refunded  -30    2025-01-14   Success 'Matter Fee'
            4  same_day  120    2025-01-11   Success 'Matter Fee'
            5  same_day  -20.01 2025-01-11   Success 'Matter Fee'
            6  same_day  500    .            Success 'Matter Fee'
            7  early     100    2025-01-08   Success 'Matter Fee'
            8  undated   100    2025-01-08   Success 'Matter Fee'""",
    ).expect(
        trust.deposit_payoff_dates,
        """ matter_id due paid_total paid_off_on days_to_pay
            refunded  100 70         2025-01-13  3
            same_day  100 99.99      .           .
            early     100 100        2025-01-08  -2
            undated   100 100        2025-01-08  .
            silent    100 0          .           .""",
    )


def test_trust_reconciliation(given):
    given(
        matters="""
            id    matter_fee_paid
            even  50
            over  50.01
            under .
            idle  .""",
        crm_payments="""
            id matter_id amount payment_date status    invoice_type
            1  even      50     2025-01-24   completed 'Matter Fee'
            2  even      7      2025-01-25   Completed 'Matter Fee'
            3  over      50     2025-01-01   Completed 'Matter Fee'
            3  over      50     2025-01-01   Completed 'Matter Fee'
            4  under     20     2025-01-01   Completed 'Matter Fee'
            5  EVEN      .      2025-01-01   Completed 'Matter Fee'
            6  .         9      2025-01-01   Completed 'Matter Fee'""",
    ).expect(
        trust.trust_reconciliation,
        """ matter_id recorded ledger_total difference payments finding
            over      50.01    50           0.01       1        overstated
            under     0        20           -20        1        understated
            EVEN      0        0            0          1        unknown_matter""",
    )


def test_billing_running_totals(given):
    given(billing="""
            case_id amount paid_on             payment_status
            1       10     2024-01-01          COMPLETED
            1       10     2024-01-01          COMPLETED
            1       .      2024-01-30T23:59:59 COMPLETED
            1       -5     2024-01-31          COMPLETED
            1       99     2024-01-02          FAILED
            1       99     .                   COMPLETED
            .       99     2024-01-02          COMPLETED
            2       inf    2024-01-01          COMPLETED""").expect(
        receipts.billing_running_totals,
        """ case_id paid_on             payments amount running_total trailing_30_days
            1       2024-01-01          2        20     20            20
            1       2024-01-30T23:59:59 1        0      20            20
            1       2024-01-31          1        -5     15            -5
            2       2024-01-01          1        0      0             0""",
    )


def test_failed_payment_recovery(given):
    given(billing="""
            case_id amount paid_on             payment_status
            1       10     2023-12-31T23:59:59 FAILED
            1       10     2024-01-01          FAILED
            1       10.004 2024-01-01          FAILED
            1       10     2024-01-10          FAILED
            1       10     2024-01-15          FAILED
            1       10     2024-01-15          COMPLETED
            1       10.01  2024-01-16          COMPLETED
            2       10     2024-01-16          COMPLETED
            1       .      2024-01-01          FAILED""").expect(
        charges.failed_payment_recovery,
        """ case_id amount failed_at           attempts recovered_at recovered
            1       10     2023-12-31T23:59:59 1        .            false
            1       10     2024-01-01          2        2024-01-15   true
            1       10     2024-01-10          1        2024-01-15   true
            1       10     2024-01-15          1        .            false""",
    )


def test_double_charge_runs(given):
    given(billing="""
            case_id amount created_at          payment_status
            1       25     2024-01-01T10:00    COMPLETED
            1       25     2024-01-01T10:10    COMPLETED
            1       25     2024-01-01T10:20    COMPLETED
            1       25     2024-01-01T10:25    FAILED
            1       25     2024-01-01T10:30:01 COMPLETED
            1       30     2024-01-01T10:05    COMPLETED
            1       30     2024-01-01T10:05    COMPLETED
            2       0.004  2024-01-01          COMPLETED
            2       0.004  2024-01-01          COMPLETED
            .       5      2024-01-01          COMPLETED
            .       5      2024-01-01          COMPLETED""").expect(
        charges.double_charge_runs,
        """ case_id amount first_at         last_at          charges excess
            1       25     2024-01-01T10:00 2024-01-01T10:20 3       50
            1       30     2024-01-01T10:05 2024-01-01T10:05 2       30""",
    )


def test_monthly_cash_receipts(given):
    given(
        billing="""
            amount paid_on             payment_status
            10     2023-11-30T23:59:59 COMPLETED
            10     2023-11-30T23:59:59 COMPLETED
            1      2024-01-01          COMPLETED
            .      2024-02-01          COMPLETED
            99     .                   COMPLETED
            99     2022-01-01          REFUNDED""",
        crm_payments="""
            id amount payment_date status
            1  5      2024-01-31   success
            1  5      2024-01-31   success""",
    ).expect(
        receipts.monthly_cash_receipts,
        """ month      legacy_amount crm_amount total_amount year_to_date change_amount
            2023-11-01 20            0          20           20           .
            2023-12-01 0             0          0            20           -20
            2024-01-01 1             5          6            6            6
            2024-02-01 0             0          0            6            -6""",
    )


def test_collection_cohorts(given):
    given(
        legacy_cases="""
            id created_at
            1  2024-01-31T23:00
            2  2024-01-01
            3  2024-01-02
            4  2024-01-03
            5  .
            6  2024-02-01""",
        billing="""
            case_id amount paid_on    payment_status
            1       10     2023-11-05 COMPLETED
            1       10     2024-01-31 COMPLETED
            2       .      2024-01-05 COMPLETED
            1       7      2024-02-01 COMPLETED
            2       -2     2025-01-01 COMPLETED
            3       99     .          COMPLETED
            5       99     2024-01-01 COMPLETED""",
    ).expect(
        receipts.collection_cohorts,
        """ cohort     month_no cohort_cases paying_cases paying_share collected collected_to_date
            2024-01-01 0        4            2            0.5          20        20
            2024-01-01 1        4            1            0.25         7         27
            2024-01-01 12       4            1            0.25         -2        25""",
    )


def test_client_lifetime_value(given):
    given(
        people=[{"id": 7}, {"id": 8}, {"id": 9}],
        legacy_cases="""
            id client
            1  '{"id": 7}'
            2  '{"id": "007"}'
            3  '{"id": "+7"}'
            4  '{"spouse": {"id": 8}}'""",
        billing="""
            case_id amount payment_status
            1       10     COMPLETED
            1       10     COMPLETED
            2       -3     COMPLETED
            3       99     COMPLETED""",
        matters="""
            id client_legacy_id
            a  7
            b  8
            c  n/a""",
        crm_payments="""
            id matter_id amount status  invoice_type
            1  a         5      SUCCESS 'Filing Fee'
            1  a         5      SUCCESS 'Filing Fee'
            2  b         .      Success .""",
    ).expect(
        receipts.client_lifetime_value,
        """ person_id case_count matter_count legacy_paid crm_paid total_paid returning_client
            7         2          1            17          5        22         true
            8         0          1            0           0        0          false
            9         0          0            0           0        0          false""",
    )


def test_monthly_business_review(given):
    contract_terms = {"signing_date": date(2024, 1, 31), "contract_price": Decimal(100)}
    given(
        decisions=[
            {"id": 1, "status_id": 6, "case_numbers": [{}, {}], **contract_terms},
            {"id": 2, "status_id": 6, "case_numbers": [], **contract_terms},
            {"id": 3, "status_id": 7, "case_numbers": [{}], **contract_terms},
        ],
        legacy_contracts="""
            signing_date contract_total initial_deposit
            2024-01-01   ' $1,000 '     tbd
            2024-01-01   ' $1,000 '     tbd
            2024-02-01   .              $5""",
        matters="""
            id open_date  contract_total initial_deposit_paid
            a  2024-02-29 10             1
            b  .          99             99""",
    ).expect(
        monthly_business_review,
        """ month   generation  contracts contract_value initial_payments
            2024-01 decision    1         100            0
            2024-01 client_list 1         1000           0
            2024-01 all         2         1100           0
            2024-02 client_list 1         0              5
            2024-02 matter      1         10             1
            2024-02 all         2         10             6
            all     decision    1         100            0
            all     client_list 2         1000           5
            all     matter      1         10             1
            all     all         4         1110           6""",
    )


def test_client_receivables(given):
    def make_decision(decision_id, price, *numbers, status_id=1):
        terms = {"status_id": status_id, "contract_price": Decimal(price)}
        return {
            "id": decision_id,
            "case_numbers": [{"case_number": n} for n in numbers],
            **terms,
        }

    given(
        legacy_contracts="""
            unique_case_identifier contract_total
            -1-1-                  $9,999
            2-1                    tbd
            --                     $5""",
        decisions=[
            make_decision(1, 300, "1-2", None, "1-1"),
            make_decision(2, 400, "1-1"),
            make_decision(3, 900, "1-3"),
            make_decision(4, 900, "3-1", status_id=7),
        ],
        matters="""
            id display_name  contract_total
            a  '1 - 1 - Ana' .
            b  '1 - 3 - Ana' 50""",
        legacy_cases="""
            id case_number_identifier
            1  '1-9 '
            2  2
            3  3-1""",
        billing="""
            case_id amount paid_on          payment_status
            1       10     2024-01-01       COMPLETED
            1       10     2024-01-01       COMPLETED
            1       -5     2025-01-01       COMPLETED
            2       7      2024-03-01T01:00 COMPLETED
            3       99     2024-01-01       COMPLETED""",
        crm_payments="""
            id matter_id amount payment_date status  invoice_type
            1  a         100    2024-09-09   success 'Matter Fee'
            1  a         100    2024-09-09   success 'Matter Fee'
            2  a         99     2024-10-10   Success 'Filing Fee'""",
    ).expect(
        client_receivables,
        """ account contracts contract_value paid balance last_paid_on
            1       2         450            115  335     2024-09-09
            2       1         0              7    -7      2024-03-01""",
    )
