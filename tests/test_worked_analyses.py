"""Test sales, quality and identity jobs against hand-calculated results on synthetic data."""

from decimal import Decimal

import pytest

from caseload.identity import matching, referrals
from caseload.quality import blind_spots, drift, export, links
from caseload.sales import attribution, funnel, scorecards
from tests.support import page


def test_last_touch_attribution(given):
    given(
        matters="""
            id      client_phone_number created_timestamp
            real    '+1 (555) 010-0001' 2024-06-01
            undated 5550100001          .
            zeros   000-000-0000        2024-06-01""",
        submissions="""
            id phone_number form_filled_date    marketing_source
            1  555-010-0001 2020-01-01          .
            2  5550100001   2020-01-01          TV
            3  5550100001   2024-06-01          Radio
            4  5550100001   2024-06-01          Web
            5  5550100001   2024-06-01T00:00:01 Late
            6  5550100001   .                   Undated
            7  0000000000   2020-01-01          Zeros""",
    ).expect(
        attribution.last_touch_attribution,
        """ matter_id touches submission_id form_filled_date marketing_source first_source
            real      4       4             2024-06-01       Web              .
            undated   0       .             .                .                .
            zeros     0       .             .                .                .""",
    )


def test_lead_funnel_by_source(given):
    given(
        submissions="""
            id form_filled_date marketing_source crm_intake_id
            1  2024-01-01       ' WEB '          .
            2  2024-01-31       web              intake000000001
            3  2024-01-05       ' '              INTAKE000000001
            4  2024-01-05       .                .
            5  .                web              .""",
        lead_reviews="""
            id stage     submission_id intake_result_id
            1  screening 1             1
            2  screening 1             1
            3  screening 3             2
            4  editor    4             1""",
        decisions="""
            id submission_id status_id
            1  1             7
            2  4             5
            3  4             7""",
        intakes=[{"id": "intake000000001XYZ", "matter_id": "unknown"}],
    ).expect(
        funnel.lead_funnel_by_source,
        """ month      source  leads screened qualified consulted converted conversion_rate
            2024-01-01 web     2     1        1         2         1         0.5
            2024-01-01 unknown 2     1        0         1         1         0.5""",
    )


def test_lead_stage_waits(given):
    given(
        submissions="""
            id initial_submission_date form_filled_date
            1  2024-01-01              2024-03-01
            2  .                       2024-01-01
            3  2024-01-01              .
            4  2024-01-01              .
            5  2024-01-01              .
            6  .                       .""",
        lead_reviews="""
            id stage     submission_id time_stamp
            0  screening 1             2024-05-05
            1  screening 1             2024-01-01
            2  screening 2             2024-01-01T00:00:10.9
            3  screening 3             2024-01-01T00:00:20
            4  screening 4             2024-01-01T00:00:30
            5  screening 5             2023-12-31
            6  screening 6             2024-01-01
            1  editor    1             2024-01-01T00:01
            6  editor    6             2024-01-02""",
        decisions="""
            id submission_id decided_at
            1  1             2024-01-01T01:00""",
    ).expect(
        funnel.lead_stage_waits,
        """ month      leg                 leads median_seconds p90_seconds max_seconds
            2024-01-01 form_to_screening   4     10             30          30
            2024-01-01 screening_to_editor 1     60             60          60
            2024-01-01 editor_to_decision  1     3540           3540        3540
            2024-01-01 form_to_decision    1     3600           3600        3600""",
    )


def test_strategist_scorecard(given):
    given(
        decisions="""
            id submission_id status_id decided_at       consulta_date consulted_by_id contract_price
            1  1             1         2024-04-15T05:00 2024-05-01    1               100
            2  2             5         2024-07-28T05:00 2024-05-31    1               999
            3  3             1         2024-05-05       2024-05-05    1               999
            4  3             1         2024-07-28T05:01 2024-05-05    1               999
            5  .             1         2024-05-05       2024-05-05    1               999""",
        intakes="""
            id strategy_specialist_email matter_id converted_date   matter_total_contract_amount
            a  b@x.example               m         2024-06-01T05:59 100
            b  c@x.example               unknown   2024-05-05       999
            c  .                         m         2024-05-05       999""",
        matters=[{"id": "m"}],
        lookups=[{"kind": "staff", "staff_id": 1, "work_email": "A@x.example"}],
    ).expect(
        scorecards.strategist_scorecard,
        """ month      specialist_email consultations conversion_rate converted_value value_rank
            2024-05-01 a@x.example      2             0.5             100             1
            2024-05-01 b@x.example      1             1               100             1
            2024-05-01 c@x.example      1             0               0               3""",
    )


def test_screener_scorecard(given):
    given(
        lead_reviews="""
            id stage     submission_id intake_result_id screener_owner time_stamp
            1  screening 1             1                a@x.example    2024-01-01
            2  screening 1             1                a@x.example    2024-01-02
            3  screening 2             1                a@x.example    2024-01-03
            4  screening .             1                a@x.example    2024-01-04
            5  screening 3             2                a@x.example    2024-01-05
            6  screening 1             1                A@x.example    2024-02-01
            7  screening 1             1                a@x.example    .
            8  editor    1             1                a@x.example    2024-01-01""",
        decisions="""
            id submission_id status_id
            1  1             6
            2  2             1
            3  2             7
            4  3             1""",
        lookups="""
            kind  staff_id f_name l_name work_email
            staff 1        Al     .      a@x.example
            staff 2        Zoe    Lee    a@x.example
            staff 3        Bo     Lee    a@x.example""",
    ).expect(
        scorecards.screener_scorecard,
        """ screener_owner month      screener_name calls qualified_leads contracts
            a@x.example    2024-01-01 'Bo Lee'      5     2               1
            A@x.example    2024-02-01 .             1     1               1""",
    )


def test_top_lost_reasons(given):
    given(
        decisions="""
            id submission_id status_id consulta_date reason_for_dnq_id not_converted_reason
            1  1             3         2024-03-31    1                 .
            2  1             7         2024-03-31    1                 1
            3  2             3         2024-04-01    1                 .
            4  3             3         .             1                 .""",
        intakes="""
            id created_date matter_id dnq   reason_for_dnq strategy_analyst_status
            a  2024-01-01   .         true  .              'Not converted'
            b  2024-01-01   .         true  .              .
            c  2024-01-01   .         true  b              .
            d  2024-01-01   .         true  a              .
            e  2024-01-01   .         true  Z              .
            f  2024-01-01   m         true  b              .
            g  2024-01-01   .         false b              'not converted'""",
        lookups=[{"kind": "dnq_reason", "code": 1, "name": "Age"}],
    ).expect(
        scorecards.top_lost_reasons,
        """ origin quarter    outcome       place reason  lost share
            legacy 2024-01-01 not_converted 1     unknown 1    1
            legacy 2024-04-01 dnq           1     Age     1    1
            crm    2024-01-01 dnq           1     unknown 2    0.4
            crm    2024-01-01 dnq           2     Z       1    0.2
            crm    2024-01-01 dnq           3     a       1    0.2""",
    )


def test_matter_drift_report(given):
    amounts = {"contract_total": 1e3, "matter_fee_paid": 5}
    record = {"id": "m", "client": {}, "status": "open", **amounts}
    given(
        crm_pages=[
            page(
                1,
                "matter",
                {**record, "department": "Superseded"},
                {**record, "id": "unstored"},
            ),
            page(
                2,
                "matter",
                record,
                {**record, "status": "Bad", "open_date": "2024-02-30"},
            ),
            page(3, "matter", {"id": "m", "status": "No client"}),
        ],
        matters="""
            id status contract_total client_phone_number
            m  Open   1000           555
            n  Open   1              .""",
    ).expect(
        drift.matter_drift_report,
        """ matter_id field_name          stored_value export_value
            m         status              Open         open
            m         matter_fee_paid     .            5.00
            m         client_phone_number 555          .""",
    )


def test_stale_synced_intakes(given):
    defaults = {
        "specialist_id": "u",
        "client_status": "CONSULTED",
        "created_date": "2024-07-27T06:06:41.000-0600",
    }
    qa_approved = {"client_status": "New", "consulta_qa_status": "approved"}
    overrides = {
        "fine": {},
        "alone": {"specialist_id": None, "client_name": "Test"},
        "new": {"client_status": None, "client_name": "Test"},
        "trainee": {**qa_approved, "client_name": "TRAIN"},
        "old": {
            "created_date": "2024-07-27T06:06:40.000-0600",
            "converted_date": "soon",
        },
    }
    records = [
        {"id": intake_id, **defaults, **fields}
        for intake_id, fields in overrides.items()
    ]
    given(
        crm_pages=[page(2, "intake", *records), page(1, "intake", {"id": "fine"})],
        intakes=[
            {"id": intake_id, "client_status": "Stored"}
            for intake_id in [*overrides, "FINE"]
        ],
    ).expect(
        drift.stale_synced_intakes,
        """ intake_id reason       stored_status export_status
            FINE      not_exported Stored        .
            alone     unassigned   Stored        CONSULTED
            new       status       Stored        .
            trainee   test_name    Stored        New
            old       too_old      Stored        CONSULTED""",
    )


def test_intake_status_history(given):
    snapshots = [
        (3, "Gone"),
        (5, "New"),
        (1, "New"),
        (2, "New"),
        (3, None),
        (4, None),
        (32, "Bad"),
    ]
    records = [
        {
            "id": "i",
            "client_status": status,
            "last_modified_date": f"2024-01-{day:02}T00:00:00-0600",
        }
        for day, status in snapshots
    ]
    given(crm_pages=[page(1, "intake", *records)]).expect(
        drift.intake_status_history,
        """ intake_id version_no client_status valid_from       valid_to
            i         1          New           2024-01-01T06:00 2024-01-03T06:00
            i         2          .             2024-01-03T06:00 2024-01-05T06:00
            i         3          New           2024-01-05T06:00 .""",
    )


def test_crm_export_audit(given):
    records = [{"id": "a"}, {"id": "A"}, {"id": ""}]
    given(
        crm_pages=[
            page(0, "intake", *records),
            page(3, "intake", *records),
            page(6, "intake", body='{"totalSize": "many", "records": [{}]}'),
            page(9, "intake", body='{"totalSize": 5, "records": ['),
            page(1, "matter", body='{"error": "made up"}'),
        ]
    ).expect(
        export.crm_export_audit,
        """ crm_object fetched_on pages unreadable_pages miscounted_pages
            intake     2025-02-01 4     1                1
            matter     2025-02-02 1     1                0""",
        """ crm_object stated_records received_records distinct_ids
            intake     6              7                2
            matter     0              0                0""",
    )


def test_broken_link_audit(given):
    given(
        submissions=[{"id": 1, "person_id": 5}],
        decisions=[
            {"id": i, "submission_id": key} for i, key in enumerate([1, 2, 2, 3, None])
        ],
        legacy_cases=[{"id": 1, "client": '{"id": "-7"}'}],
        billing=[{"case_id": 1}] * 2,
        matters=[{"id": "m"}],
        crm_payments=[{"matter_id": matter_id} for matter_id in ("m", "M", "")],
    ).expect(
        links.broken_link_audit,
        """ link                       row_count null_rows orphan_rows orphan_keys
            decisions.submission_id    5         1         3           2
            lead_reviews.submission_id 0         0         0           0
            submissions.person_id      1         0         1           1
            legacy_cases.client        1         1         0           0
            billing.case_id            2         0         0           0
            intakes.matter_id          0         0         0           0
            crm_payments.matter_id     3         0         2           2""",
    )


def test_case_number_collisions(given):
    entries = [{"case_number": number} for number in ("sold", "sold", "shared")]
    given(
        legacy_cases="""
            id case_number_identifier created_at
            1  twice                  .
            3  twice                  2023-01-01
            2  -twice-                2023-01-01
            4  'twice '               2020-01-01
            5  sold                   .
            6  .                      .
            7  .                      .""",
        decisions=[{"id": n, "status_id": n, "case_numbers": entries} for n in (1, 2)],
        legacy_contracts=[
            {"unique_case_identifier": n} for n in ("shared", "listed", "listed")
        ],
    ).expect(
        links.case_number_collisions,
        """ case_number case_count spellings decision_count list_rows first_case_id
            twice       3          2         0              0         2
            shared      0          0         1              1         .
            listed      0          0         0              2         .""",
    )


def test_misstated_contracts(given):
    def make_decision(decision_id, is_bundle, *case_numbers):
        amounts = {"contract_price": Decimal(900), "down_payment_amount": Decimal(100)}
        sale_fields = {
            "status_id": 1,
            "case_numbers": [{"case_number": n} for n in case_numbers],
        }
        return {
            "id": decision_id,
            "bundle_case_contract": is_bundle,
            **sale_fields,
            **amounts,
        }

    given(
        decisions=[
            make_decision(1, True, "1-1", "1-1", "1-2"),
            make_decision(2, False, "2-1", "2-2"),
            make_decision(3, True, "3-2"),
            make_decision(4, True),
        ]
    ).expect(
        blind_spots.misstated_contracts,
        """ decision_id cases reported_price reported_deposit
            2           2     1800           1000
            3           1     0              0""",
    )


def test_doubtful_phone_links(given):
    given(
        matters="""
            id client_phone_number
            a  5550100001
            b  555-010-0001
            c  555.010.0001
            d  0000000000
            e  .""",
        submissions="""
            id phone_number
            1  5550100001
            2  555-010-0001
            3  0000000000""",
    ).expect(
        blind_spots.doubtful_phone_links,
        """ matter_id reported_id normalised_id finding
            b         2           1             earlier_form_missed
            c         .           1             missed
            d         3           .             not_a_real_number""",
    )


def test_stale_trust_deposits(given):
    given(
        matters="""
            id    open_date  iolta_deposits_total
            right 2024-11-01 10
            stale 2024-11-01 .
            old   2024-10-31 5
            idle  2024-11-01 .""",
        crm_payments="""
            id matter_id amount payment_date status  invoice_type
            1  right     10     2024-11-30   Success 'Matter Fee'
            2  stale     10     2024-11-30   Success 'Matter Fee'
            3  old       5      2024-11-01   Success 'Matter Fee'""",
    ).expect(
        blind_spots.stale_trust_deposits,
        """ matter_id stored_total ledger_total next_sync_fixes
            stale     .            10           true
            old       5            0            false""",
    )


def test_late_billing_entries(given):
    given(billing="""
            amount paid_on    created_at          payment_status
            1      2024-02-01 2024-02-29T23:59:59 COMPLETED
            2      2024-02-01 2024-03-01          COMPLETED
            4      2024-02-01 2024-03-10          COMPLETED
            8      2024-02-01 2024-04-10          FAILED
            16     2024-03-01 .                   COMPLETED""").expect(
        blind_spots.late_billing_entries,
        """ month      collected late_entries entered_late most_days_late
            2024-02-01 7         2            6            10
            2024-03-01 16        0            0            .""",
    )


def test_client_identity_clusters(given):
    given(
        submissions="""
            id phone_number   email          person_id
            1  1-555-010-0001 ' A@x.example' .
            2  .              a@x.example    7
            3  0100001        none           8
            4  0100001        none           8""",
        people=[{"id": 7}],
        matters="""
            id client_phone_number client_legacy_id
            m  5550100001          .
            n  .                   07""",
    ).expect(
        matching.client_identity_clusters,
        """ node         cluster_id   cluster_size
            matter:m     matter:m     4
            submission:1 matter:m     4
            submission:2 matter:m     4
            person:7     matter:m     4
            matter:n     matter:n     1
            submission:3 submission:3 1
            submission:4 submission:4 1""",
    )


def test_identity_clusters_ignore_contacts_shared_by_over_twenty_records(given):
    rows = [
        {"id": n, "email": "a@x.example" if n < 20 else "b@x.example"}
        for n in range(41)
    ]
    cluster_sizes = given(submissions=rows).run(matching.client_identity_clusters)[
        "cluster_size"
    ]
    assert sorted(cluster_sizes.to_pylist()) == [1] * 21 + [20] * 20


def test_fuzzy_client_matches(given):
    given(
        matters="""
            id client_full_name client_dob client_legacy_id
            m  ' ANA   ruiz'    1970-01-01 1
            n  ' '              1970-01-01 .""",
        people="""
            id full_name   date_of_birth
            1  'Ana Ruiz'  1970-01-01
            2  'Aná Ruiz'  1970-01-01
            3  'Ana Riuz'  1970-01-01
            4  'Anna Riuz' 1970-01-01
            5  'Ana Ruiz'  1970-1-1
            6  Al          1970-01-01""",
    ).expect(
        matching.fuzzy_client_matches,
        """ matter_id person_id distance already_linked
            m         1         0        true
            m         2         1        false
            m         3         2        false""",
    )


@pytest.fixture
def referred(given):
    """A refers B, who refers C. X and Y refer each other, and Y refers Z."""
    return given(
        matters="""
            id client_account_number contract_total
            a  A                     1
            b  B                     2
            b2 B                     4
            c  C                     .
            x  X                     10
            y  Y                     20
            z  Z                     40""",
        intakes="""
            id matter_id referred_by_client_number created_date
            1  a         A                         2020-01-01
            2  b         unknown                   2020-01-01
            3  b         C                         .
            4  b2        A                         2024-01-01
            5  c         B                         2024-01-01
            6  c         A                         2024-01-01
            7  x         Y                         .
            8  y         X                         .
            9  z         Y                         .""",
    )


def test_referral_chains(referred):
    referred.expect(
        referrals.referral_chains,
        """ client_number referrer root_client depth circular
            A             .        A           0     false
            B             A        A           1     false
            C             B        A           2     false
            X             Y        .           .     true
            Y             X        .           .     true
            Z             Y        .           .     true""",
    )


def test_referral_downline_value(referred):
    referred.expect(
        referrals.referral_downline_value,
        """ client_number own_value direct_referrals downline_clients downline_value
            A             1         1                2                6
            B             6         1                1                0
            C             0         0                0                0
            X             10        1                2                60
            Y             20        2                2                50
            Z             40        0                0                0""",
    )
