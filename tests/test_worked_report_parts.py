"""Test report components against hand-computed expected results. All test data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

from caseload.reports import contract_parts
from caseload.reports.business_review import archive_live_union
from caseload.reports.case_register import case_register_view
from caseload.reports.caseload_history import caseload_at_month_end
from caseload.sync.nesting import nest_intake_parents
from tests.support import to_multiset


def contract(decision_id, *case_numbers, **fields):
    entries = [{"case_number": n} if isinstance(n, str) else n for n in case_numbers]
    return {"id": decision_id, "status_id": 1, "case_numbers": entries, **fields}


def test_contracts_from_decisions(given):
    contract_terms = {
        "case_type": "typed",
        "contract_price": Decimal(900),
        "down_payment_amount": Decimal(100),
        "down_payment_received": Decimal(40),
    }
    case_1 = {"case_number": "1-1", "case_type_id": 3, "legacy_id": 0}
    case_2 = {"case_number": "2-2", "case_type_id": 3}
    given(
        decisions=[
            contract(
                1,
                case_1,
                case_1,
                "1-2",
                bundle_case_contract=False,
                case_type_id=99,
                **contract_terms
            ),
            contract(2, case_2, signing_date=date(2023, 5, 5), **contract_terms),
            contract(3, bundle_case_contract=False, **contract_terms),
            contract(4, "4-1", status_id=7),
        ],
        legacy_cases="""
            id case_number_identifier created_at       case_status
            10 1-1                    .                OPEN
            11 1-1                    2023-01-02T23:00 OPEN
            12 1-1                    2023-01-02T23:00 CLOSED
            13 1-1-                   2023-03-03       open
            14 '2-2 '                 2023-01-01       OPEN""",
        lookups="""
            kind      code case_type case_sub_type department
            case_type 3    Visa      U-visa        Removal
            status    99   .         .             .""",
    ).expect(
        contract_parts.contracts_from_decisions,
        """ decision_id case_number case_id signing_date department case_type case_sub_type
            1           1-1         11      2023-01-02   Removal    Visa      U-visa
            1           1-1         13      2023-03-03   Removal    Visa      U-visa
            1           1-2         .       .            .          .         .
            2           2-2         .       2023-05-05   Removal    typed     U-visa
            3           .           .       .            .          typed     .""",
        """ case_number contract_total opening_deposit initial_payment legacy_case is_converted
            1-1         900            100             40              true        true
            1-1         900            100             40              true        false
            1-2         900            900             900             false       false
            2-2         0              0               0               false       false
            .           0              0               0               false       false""",
    )


def test_contracts_from_client_list(given):
    given(
        legacy_contracts="""
            unique_case_identifier signing_date deposit_amount initial_deposit consult_attorney
            1-1                    .            .              $1,200.50       FA
            1-1                    .            .              $1,200.50       FA
            2-1                    2022-02-02   ''             -5              fa
            .                      .            '$ 7 '         free            .""",
        legacy_cases="""
            id case_number_identifier created_at case_status
            1  1-1                    2022-01-01 OPEN
            2  -1-1                   .          CLOSED
            3  .                      .          OPEN""",
        billing="""
            case_id paid_on    payment_status
            1       .          COMPLETED
            1       2022-03-01 FAILED
            1       2022-04-01 COMPLETED""",
    ).expect(
        contract_parts.contracts_from_client_list,
        """ case_number case_id signing_date opening_deposit initial_payment first_paid_on
            1-1         1       2022-01-01   1200.50         1200.50         2022-03-01
            1-1         2       .            1200.50         1200.50         .
            2-1         .       2022-02-02   .               -5              .
            .           .       .            7               .               .""",
        """ case_number case_status department is_signed is_converted
            1-1         OPEN        Family     false     true
            1-1         CLOSED      Family     false     false
            2-1         .           Removal    true      false
            .           .           Removal    false     false""",
    )


def test_decision_contract_contacts(given):
    staff_ids = {"consulted_by_id": 4, "contract_coordinator_author": 5}
    given(
        decisions=[
            contract(1, "1-1", "1-2", submission_id=1, **staff_ids),
            contract(2, submission_id=2, contract_coordinator_calls_assigned=4),
        ],
        legacy_cases=[
            {"id": 1, "case_number_identifier": "1-1", "client": '{"id": 7}'}
        ],
        people="""
            id full_name email_or_alt_email phone country_mailing
            7  'Ana M.'  ''                 .     MX""",
        submissions="""
            id first_name last_name email       phone_number person_id residence_country portal_link
            1  Ana        Ruiz      a@x.example 555          8         US                form-link
            2  Luis       .         .           .            .         .                 .""",
        lookups="""
            kind       staff_id name
            strategist 4        Sam
            staff      5        Kim""",
    ).expect(
        contract_parts.decision_contract_contacts,
        """ decision_id case_number full_name  email       phone client_id residence_country
            1           1-1         'Ana M.'   ''          555   7         MX
            1           1-2         'Ana Ruiz' a@x.example 555   8         US
            2           .           .          .           .     .         .""",
        """ case_number portal_link                     specialist contract_author contract_calls
            1-1         https://portal.example/person/7 Sam        .               .
            1-2         form-link                       Sam        .               .
            .           .                               .          .               Sam""",
    )


def test_matter_lead_link(given):
    given(
        matters="""
            id    client_phone_number consulta_scheduled_date
            full  555                 2024-09-09T01:00
            blank ''                  2024-09-09T01:00
            none  .                   .""",
        submissions="""
            id phone_number initial_submission_date form_filled_date
            0  5-5-5        .                       .
            1  555          2024-02-01              2024-02-02
            2  555          2023-01-01              .
            3  ''           .                       2024-03-03
            4  ''           .                       .
            5  .            .                       .""",
        lead_reviews="""
            id stage     submission_id intake_result_id time_stamp call_type
            1  screening 1             2                2024-02-03 Missed
            1  editor    1             1                2024-02-03 .
            2  screening 1             1                2024-02-09 Inbound
            3  screening 1             1                2024-02-04 Callback
            4  screening 4             1                2024-02-04 Inbound""",
        decisions="""
            id submission_id status_id consulta_date
            8  1             3         2024-02-10
            9  1             1         2024-02-11""",
        intakes="""
            id matter_id marketing_source
            a  full      Radio
            B  full      Web""",
    ).expect(
        contract_parts.matter_lead_link,
        """ matter_id candidates submission_id screening_id intake_disposition_date call_type
            full      2          1             2            2024-02-09              Inbound
            blank     2          3             .            .                       .
            none      0          .             .            .                       .""",
        """ matter_id decision_id consulta_date intake_filled_date intake_id referral_source
            full      8           2024-02-10    2024-02-01         B         Web
            blank     .           2024-09-09    2024-03-03         .         .
            none      .           .             .                  .         .""",
    )


def test_matter_staff_roles(given):
    given(
        matters="""
            id       strategy_specialist created_by_id contract_coordinator client_phone_number
            named    u1                  u1            u2                   .
            nameless u2                  .             u1                   555
            unset    .                   U1            .                    555""",
        submissions=[{"id": 1, "phone_number": "555"}],
        decisions="""
            id submission_id consulted_by_id
            1  1             4
            2  1             1""",
        lookups="""
            kind       staff_id crm_user_id f_name l_name work_email  name
            staff      1        u1          Zoe    Lee    b@x.example .
            staff      2        u1          Al     Lee    z@x.example .
            staff      3        u2          Kim    .      k@x.example .
            staff      4        .           .      .      c@x.example .
            strategist 4        .           .      .      .           Sam""",
    ).expect(
        contract_parts.matter_staff_roles,
        """ matter_id contract_author contract_calls specialist review_specialist specialist_email
            named     'Al Lee'        .              'Al Lee'   'Al Lee'          b@x.example
            nameless  .               'Al Lee'       .          Sam               c@x.example
            unset     .               .              Sam        Sam               c@x.example""",
    )


def test_case_register_view(given):
    signing_date = date(2023, 1, 1)
    given(
        decisions=[
            contract(9, "1-1", "2-1", signing_date=signing_date),
            contract(10, "2-1", "2-1", signing_date=signing_date),
            contract(11),
        ],
        legacy_contracts="""
            unique_case_identifier signing_date
            1-1                    2023-01-01
            1-1                    2023-01-01
            2-1                    .""",
        matters="""
            id display_name    open_date
            a  ' 3 -  1 - Ana' .
            b  4               .
            c  .               2025-01-01""",
    ).expect(
        case_register_view,
        """ case_number generation  source_id recorded_date versions
            1-1         client_list .         2023-01-01    2
            2-1         decision    10        2023-01-01    3
            '3 - 1'     matter      a         .             1
            '4 - '      matter      b         .             1
            .           matter      c         2025-01-01    2""",
    )


def test_archive_live_union(given):
    given(
        legacy_contracts="""
            unique_case_identifier case_type contract_total
            1-1                    Visa      $1,000
            1-1                    Visa      1000.00""",
        matters="""
            id     open_date  client_dob
            leap   2024-08-31 2000-02-29
            winter 2024-08-31 2000-02-28
            late   2024-09-01 2000-02-28
            blank  2024-01-01 .""",
    ).expect(
        archive_live_union,
        """ case_ref recorded_date case_type contract_total age
            1-1      .             Visa      1000           .
            leap     2024-08-31    .         .              24
            winter   2024-08-31    .         .              24
            winter   2024-08-31    .         .              25
            late     2024-09-01    .         .              25
            blank    2024-01-01    .         .              .""",
    )


def test_nest_intake_parents(given):
    result = given(
        intakes="""
            id matter_id strategy_specialist_email
            a  m         s@x.example
            b  M         S@x.example
            c  .         .""",
        matters=[{"id": "m"}],
        lookups="""
            kind  staff_id f_name work_email
            staff 2        Later  s@x.example
            staff 1        Sam    s@x.example
            staff 0        Nobody .""",
    ).run(nest_intake_parents)
    assert to_multiset(result.select(["id", "matter", "specialist"])) == {
        ("a", (None, None, None, None), (1, None, "Sam", None)): 1,
        ("b", None, None): 1,
        ("c", None, None): 1,
    }


def test_caseload_at_month_end(given):
    def event(activity, *ts_parts):
        return {
            "activity": activity,
            "instant": datetime(*ts_parts) if ts_parts else None,
        }

    timelines = [
        [
            event("FILED", 2025, 2, 1),
            event("OPEN", 2024, 11, 30, 23, 59),
            event(None, 2024, 12, 9),
        ],
        [
            event("OPEN", 2024, 12, 1),
            event("WAITING", 2024, 12, 1),
            event("LATE", 2025, 3, 1),
        ],
        [
            event("OPEN", 2025, 1, 1),
            event("HELD", 2025, 2, 2),
            event("OPEN", 2025, 2, 3),
        ],
        [event("UNDATED")],
    ]
    given(
        legacy_cases=[{"id": i, "timeline": rows} for i, rows in enumerate(timelines)]
    ).expect(
        caseload_at_month_end,
        """ month      status case_count entered
            2024-11-01 OPEN   1          1
            2024-12-01 OPEN   2          1
            2025-01-01 OPEN   3          1
            2025-02-01 OPEN   2          0
            2025-02-01 FILED  1          1""",
    )
