"""Tests for client master records, using synthetic clients across multiple runs."""

from datetime import date, datetime

from caseload.identity.master_records import (
    MEMBERS_TABLE,
    REDIRECTS_TABLE,
    client_master_records,
)
from caseload.sources.warehouse import Warehouse
from tests.support import to_multiset, collect_by_key, stopping_at_commit, write_tables


def form(form_id, first_name="Ana", **fields):
    return {"id": form_id, "first_name": first_name, "last_name": "Ruiz", **fields}


def test_client_records_resolve_to_one_master_excluding_relatives(spark, tmp_path):
    intake_id = "intake000000001AAA"
    data_dir = write_tables(
        tmp_path,
        submissions=[
            form(1, phone_number="555-010-0001", person_id=7, email="old@x.example"),
            form(
                2,
                "A\u0301NÁ",
                phone_number="(555) 0100001",
                crm_intake_id=intake_id[:15],
                email="New@x.example",
                form_filled_date=datetime(2024, 1, 1),
            ),
            form(3, "Luis", phone_number="555-010-0001"),
            form(4, phone_number="0000000000", person_id=8),
            form(5, phone_number="0000000000", person_id=8),
        ],
        people=[{"id": 7, "full_name": "Ana Ruis", "date_of_birth": "1990-02-03"}],
        intakes=[{"id": intake_id, "matter_id": "m"}],
        matters=[
            {
                "id": "m",
                "client_full_name": "Ana María Ruiz",
                "client_account_number": "C1",
            }
        ],
    )
    masters_df = client_master_records(spark, data_dir)
    *others, ana = masters_df.sort("matter_count").collect()
    assert [row.submission_count for row in others] == [1, 1, 1]
    assert (ana.submission_count, ana.intake_count, ana.person_count) == (2, 1, 1)
    assert (ana.full_name, ana.birth_date) == ("Ana María Ruiz", date(1990, 2, 3))
    assert (ana.phone, ana.email, ana.account_number) == (
        "5550100001",
        "new@x.example",
        "C1",
    )


def test_same_name_with_placeholder_birth_date_is_not_merged(spark, tmp_path):
    birth_dates = ["1970-01-01", "1970-01-01", "1990-02-03", "1990-02-03"]
    people = [
        {"id": n, "full_name": "Al Ruiz", "date_of_birth": dob}
        for n, dob in enumerate(birth_dates)
    ]
    masters_df = client_master_records(spark, write_tables(tmp_path, people=people))
    assert to_multiset(masters_df.select("birth_date", "person_count")) == {
        (None, 1): 2,
        (date(1990, 2, 3), 2): 1,
    }


def test_master_ids_are_stable_across_merges_splits_and_interrupted_run(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "target")

    def run_job(run_name, client_letters):
        """Run on one form per letter and return the master IDs. Equal letters share an email."""
        forms = [
            form(n, email=f"{letter}@x.example")
            for n, letter in enumerate(client_letters)
        ]
        data_dir = write_tables(tmp_path / run_name, submissions=forms)
        client_master_records(spark, data_dir, warehouse.target_dir)
        master_id_by_node = collect_by_key(
            warehouse.table(MEMBERS_TABLE).read(), "node", "master_id"
        )
        return [
            master_id_by_node[f"submission:{n}"] for n in range(len(client_letters))
        ]

    def read_redirects():
        return collect_by_key(
            warehouse.table(REDIRECTS_TABLE).read(), "retired_id", "master_id"
        )

    a, b, _, c, *_ = run_job("first", "abbcccc")
    assert len({a, b, c}) == 3
    with stopping_at_commit(MEMBERS_TABLE):
        run_job("stopped", "bbbcccc")
    assert run_job("merge", "bbbcccc") == [b] * 3 + [c] * 4 and read_redirects() == {
        a: b
    }
    assert run_job("merge_again", "ccccccc") == [c] * 7 and read_redirects() == {
        a: c,
        b: c,
    }

    split_id, *remaining_ids = run_job("split", "acccccc")
    assert remaining_ids == [c] * 6 and split_id not in {a, b, c}


def test_each_edge_case_record_has_one_stable_master(
    spark, odd_dir, tmp_path, as_if_large
):
    warehouse = Warehouse(spark, odd_dir, tmp_path)
    masters_df = client_master_records(spark, odd_dir, tmp_path)
    master_id_by_node = collect_by_key(
        warehouse.table(MEMBERS_TABLE).read(), "node", "master_id"
    )
    source_tables = ("submissions", "people", "matters", "intakes")
    assert len(master_id_by_node) == sum(
        warehouse[name].count() for name in source_tables
    )
    assert (
        set(master_id_by_node.values())
        == collect_by_key(masters_df, "master_id", "full_name").keys()
    )
    assert to_multiset(client_master_records(spark, odd_dir, tmp_path)) == to_multiset(
        masters_df
    )


def test_prefers_older_personal_contact_over_newer_placeholder_or_shared_contact(
    spark, tmp_path
):
    shared_contact = {"phone_number": "555-010-9999", "email": "none@none.example"}
    personal_contact = {"phone_number": "555-010-0001", "email": "ana@x.example"}
    forms = [
        form(n, f"Stranger {chr(97 + n)}", **shared_contact) for n in range(20)
    ] + [
        form(
            20, person_id=7, form_filled_date=datetime(2022, 1, 1), **personal_contact
        ),
        form(21, person_id=7, form_filled_date=datetime(2024, 1, 1), **shared_contact),
        form(22, **shared_contact),
    ]
    data_dir = write_tables(tmp_path, submissions=forms, people=[{"id": 7}])
    masters_df = client_master_records(spark, data_dir).select(
        "submission_count", "phone", "email"
    )
    assert to_multiset(masters_df) == {
        (2, "5550100001", "ana@x.example"): 1,
        (1, None, None): 21,
    }
