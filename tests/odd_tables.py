"""Generate small edge-case tables with nulls, ties, duplicates, hot keys and boundary values.

All names, contact details and malformed strings are synthetic test data.
"""

import json
import math
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

from caseload.sources.crm_export import RECORD_SCHEMAS
from caseload.sources.schemas import TABLES
from tests.support import page

# Every cutoff, month end and DST transition that could affect a business rule.
BOUNDARY_TIMESTAMPS = [
    datetime(2021, 12, 31, 23, 59, 59),
    datetime(2023, 7, 8),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 15, 5),
    datetime(2024, 7, 1, 5, 30),
    datetime(2024, 7, 27, 12, 6, 40),
    datetime(2024, 7, 28, 5),
    datetime(2024, 7, 28, 15, 41, 26, 952000),
    datetime(2024, 9, 1, 6),
    datetime(2024, 10, 1, 5, 56, 58, 541000),
    datetime(2024, 11, 1),
    datetime(2024, 11, 3, 9, 30),
    datetime(2024, 11, 30),
    datetime(2025, 1, 1, 5, 56, 58, 541000),
    datetime(2025, 1, 24),
    datetime(2025, 1, 31, 5, 56, 58, 541000),
    datetime(2025, 3, 1),
]
TICK = timedelta(milliseconds=1)
TIME_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 0, 10, 30, 1440, 14 * 1440, 30 * 1440)
]

IDS = list(range(1, 41))
AMOUNTS = ["0", "0.01", "100", "100", "250.50", "900", "-100", "12345678.90"]
MONEY_TEXTS = [
    "$1,234.50",
    " $900 ",
    "-$5.005",
    ".5",
    "7.",
    "1e3",
    "",
    "n/a",
    "$9 + fees",
    "\t5",
]
PHONES = ["5550100001", "(555) 010-0001", "+1 555 010 0002", "0000000000", "55501", ""]
PHONES += ["٥٥٥٠١٠٠٠٠١"]
PHONES += [f"55502000{n:02d}" for n in range(40)]
EMAILS = ["a@x.example", " A@X.example ", "no mail", ""] + [
    f"u{n}@x.example" for n in range(60)
]
NAMES = ["Ana Ruiz", " ana  RUIZ ", "Anna Ruíz", "Ana Testa", "TRAINING 1"]
NAMES += ["Al", "B", " ", "An😀 Ruz"]
BIRTH_DATES = [date(1970, 1, 1), date(2000, 2, 29), date(1990, 2, 28), date(1985, 9, 1)]
CASE_NUMBERS = [f"{number}-{part}" for number in range(10, 22) for part in (1, 2)] + [
    "",
    "10-11",
]
STAFF_EMAILS = [
    "s1@firm.example",
    "s2@firm.example",
    "S1@firm.example",
    "gone@firm.example",
]
USERS = [
    "user1",
    "user2",
    "user3",
    "k5U000000IMPORT",
    "k5U000000IMPORTEQ5",
    "k5u000000import",
]
ZIP_CODES = ["10001", "10002", "10003", "10001-0001", ""]
PLACES = ["Elm", "Elm", "Elm ", "elm", "", "Olmo ñ\nsecond line"]
ACCOUNTS = [f"C{n}" for n in range(22)] + [""]
MATTER_IDS = [f"matter{n:09d}AAA" for n in IDS]
INTAKE_IDS = [f"intake{n // 2:09d}{'AAA' if n % 2 else 'BBB'}" for n in range(60)] + [
    "ab"
]
INTAKE_REFS = (
    INTAKE_IDS[:30]
    + [long_id[:15] for long_id in INTAKE_IDS[10:40]]
    + ["", "INTAKE0000"]
)
CLIENT_JSON = [f'{{"id": {n}, "name": "N"}}' for n in IDS[:20]] + [
    '{"id": "7"}',
    '{"id": "007"}',
    '{"id": 999}',
    '{"id": null}',
    '{"id": 7.5}',
    '{"id": "merged"}',
    '{"id": 99999999999999999999}',
    '{"company": {"id": 7}}',
    '{"id": 7',
    '{"id": 7} x',
    "{'id': 7}",
    '[{"id": 7}]',
]

# Candidate values for each group of columns. Sampling is skewed toward the first value.
VALUE_POOLS = {
    "submission_id person_id case_id": [*IDS, 999],
    "export.submission_id": [*range(1, 151), "01", " 1"],
    "status_id": [1, 2, 3, 4, 5, 6, 6, 7, 99],
    "intake_result_id case_number_client_count": [1, 2, 0],
    "case_type_id reason_for_dnq_id decisions.not_converted_reason": [1, 2, 99],
    "consulted_by_id contract_coordinator_author contract_coordinator_calls_assigned": IDS[
        :8
    ],
    "legacy_id": [0, 5],
    "assigned_to": [1, 2, 3, 4, 9001, 77],
    "client_age": [30, 0],
    "export.client_age": [30, 44.0],
    "phone phone_number client_phone client_phone_number": PHONES,
    "email email_or_alt_email client_email": EMAILS,
    "full_name client_name client_full_name": NAMES,
    "marketing_source": ["Radio", " radio ", "", "ALL", "Televisión"],
    "street_address city billing_street billing_city": PLACES,
    "zip_code zip_mailing client_zip_code": ZIP_CODES,
    "office_code": ["DAL", "SAT", "PHX", "HOU", "ELP"],
    "work_email screener_owner strategy_specialist_email": STAFF_EMAILS,
    "crm_user_id strategy_specialist contract_coordinator created_by_id": USERS,
    "user_type": ["PARALEGAL", "LAWYER", "lawyer"],
    "case_number unique_case_identifier": CASE_NUMBERS,
    "case_number_identifier": [*CASE_NUMBERS, "10-1-", "--10-1", "11-1 ", "-"],
    "case_status activity": ["OPEN", "CLOSED", "open", "FILED"],
    "client": CLIENT_JSON,
    "date_of_birth": [
        *map(str, BIRTH_DATES),
        "1987-02-30",
        "1970-1-1",
        "1970-01-01 ",
        "1970",
        "",
    ],
    "client_dob": BIRTH_DATES,
    "client_legacy_id": [
        *map(str, IDS[:10]),
        "007",
        "7.0",
        "n/a",
        "",
        "99999999999999999999",
    ],
    "client_account_number referred_by_client_number": ACCOUNTS,
    "legacy_contracts.contract_total initial_deposit deposit_amount": MONEY_TEXTS,
    "consult_attorney": ["FA", "fa", "RM"],
    "billing.amount": [
        100.0,
        100.004,
        1.005,
        2.675,
        -0.005,
        0.0,
        -50.0,
        math.nan,
        math.inf,
    ],
    "payment_status": [
        "COMPLETED",
        "FAILED",
        "COMPLETED",
        "Completed",
        "PENDING",
        "UNKNOWN",
    ],
    "crm_payments.status": ["Completed", "SUCCESS", "completed ", "Refunded"],
    "invoice_type": ["Matter Fee", "matter fee", "Filing Fee", "Consultation Fee"],
    "matter_id": [*MATTER_IDS, "", "unknown", *[None] * 20],
    "crm_intake_id intake_id": INTAKE_REFS,
    "display_name": ["10 - 1 - Ruiz", " 11  -  2 ", "12", "", " - ", "13 - - 4"],
    "department": ["Family", "Removal", "", None],
    "case_type": ["VAWA", "vawa", "Defense"],
    "case_sub_type": [
        "U-visa 02",
        "U-visa 123",
        "T-visa",
        "T-visa\t04",
        "Appeal 01\n",
        "u-visa",
    ],
    "intakes.name": ["INT-0042", "INT-4-2", "no digits", "INT-" + "9" * 20],
    "tasks.name": ["New File Review", "new file review"],
    "consulta_qa_status": ["Approved", "APPROVED", "Pending"],
    "client_status": ["Consulted", "contract sent", "Turned Down", "Converted "],
    "strategy_analyst_status": [
        "Not converted",
        "Missed Consultation",
        "Informative Consultation",
    ],
}
VALUES_BY_COLUMN = {
    name: pool for names, pool in VALUE_POOLS.items() for name in names.split()
}

LIST_FIELDS = {
    "case_numbers": [
        "case_number",
        "case_type_id",
        "legacy_id",
        "case_number_client_count",
    ],
    "timeline": ["activity", "instant"],
    "tasks": ["name", "assigned_to", "completed_at"],
}
MALFORMED_VALUES = [
    "n/a",
    "",
    "2024-02-30",
    "2024-13-01T00:00:00.000+0000",
    "2024-05-06 07:08",
]
UNREADABLE_PAGES = [
    '{"totalSize":1,"records":[{"id":"x"',
    '{"error":"limit"}',
    "",
    '{"records":{}}',
]
UNREADABLE_PAGES += [
    '[{"records":[]}]',
    '{"records":[]} x',
    '{"records":[]}{"records":[]}',
]


class _RowGenerator:
    def __init__(self, seed):
        self.random = Random(seed)

    def pick(self, values):
        return values[0] if self.random.random() < 0.25 else self.random.choice(values)

    def time(self):
        choice = self.random.choice
        return (
            choice(BOUNDARY_TIMESTAMPS)
            + choice(TIME_OFFSETS)
            + TICK * choice([0, 0, 1, -1])
        )

    def value(self, table, column, dtype):
        if self.random.random() < 0.1:
            return None
        if pool := VALUES_BY_COLUMN.get(
            f"{table}.{column}", VALUES_BY_COLUMN.get(column)
        ):
            return self.pick(pool)
        if dtype.startswith("array"):
            items = [self.item(column) for _ in range(self.random.randrange(5))]
            return items + items[: self.random.randrange(2)]
        return {
            "string": lambda: self.pick(["a", "b", "B", "é", ""]),
            "boolean": lambda: self.pick([False, True]),
            "decimal(18,2)": lambda: Decimal(self.random.choice(AMOUNTS)),
            "date": lambda: self.time().date(),
            "timestamp_ntz": self.time,
            "timestamp_ltz": lambda: self.time().replace(tzinfo=UTC),
        }[dtype]()

    def item(self, column):
        if column not in LIST_FIELDS:
            return self.value(column, column, "string")
        entry = {
            field: self.value(column, field, "timestamp_ntz")
            for field in LIST_FIELDS[column]
        }
        return entry if self.random.random() < 0.95 else None

    def row(self, table, **overrides):
        random_columns = {
            name: dtype
            for name, dtype in TABLES[table].items()
            if name not in overrides
        }
        return {
            **{
                name: self.value(table, name, dtype)
                for name, dtype in random_columns.items()
            },
            **overrides,
        }

    def keyed(self, table, ids, **overrides):
        return [self.row(table, id=row_id, **overrides) for row_id in ids]

    def with_repeats(self, rows):
        return rows + self.random.choices(rows, k=len(rows) // 5)

    def json_value(self, field, dtype):
        value = self.value("export", field, dtype)
        if dtype != "string" and self.random.random() < 0.02:
            return self.random.choice(MALFORMED_VALUES)
        if isinstance(value, datetime):
            offset_hours = self.random.choice([0, -6, 5])
            local_time = (value + timedelta(hours=offset_hours)).isoformat(
                timespec="milliseconds"
            )
            return f"{local_time}{offset_hours:+03d}00"
        if isinstance(value, Decimal):
            return float(value)
        return (
            str(value) if value is not None and dtype in ("date", "string") else value
        )

    def record(self, schema, ids):
        fields = {
            name: self.json_value(name, dtype) for name, dtype in schema.fields.items()
        }
        for parent, child_fields in schema.parents.items():
            nested = {name: fields.pop(name) for name in child_fields}
            fields[parent] = self.random.choice([nested] * 8 + [None, {}])
        fields.update(id=self.pick([*ids, "", None]), revision=3)
        return {
            name: value for name, value in fields.items() if self.random.random() < 0.97
        }

    def pages(self):
        ids_by_object = {
            "intake": INTAKE_IDS[10:40],
            "matter": MATTER_IDS[10:],
            "bridge": ["bridge1"],
        }
        pages = []
        for schema in RECORD_SCHEMAS:
            candidate_ids = [
                *ids_by_object[schema.crm_object],
                "new1",
                "new1",
                "new2",
                "new2",
                "NEW1",
            ]
            for _ in range(30):
                records = [
                    self.record(schema, candidate_ids)
                    for _ in range(self.random.randrange(9))
                ]
                declared_size = self.pick(
                    [len(records), len(records), 99, None, "many", 1.5]
                )
                body = json.dumps({"totalSize": declared_size, "records": records})
                pages.append((schema.crm_object, body))
            pages += [(schema.crm_object, body) for body in UNREADABLE_PAGES]
        pages.append(("note", '{"totalSize": 1, "records": [{"id": "note1"}]}'))
        self.random.shuffle(pages)
        rows = [
            page(n, crm_object, body=body) for n, (crm_object, body) in enumerate(pages)
        ]
        return [*rows, {**page(len(rows), "intake"), "body": None}]

    def lookups(self):
        staff_ids = {"staff": range(1, 7), "strategist": range(3, 8)}
        codes = {
            "task_staff": [1, 2, 3, 4, 9001],
            "case_type": [1, 2],
            "status": range(1, 8),
            "not_converted_reason": [1, 2],
            "dnq_reason": [1, 2],
            "office_zip": range(8),
        }
        keys = [(kind, None, key) for kind, ids in staff_ids.items() for key in ids]
        keys += [(kind, key, None) for kind, ids in codes.items() for key in ids]
        return [
            self.row("lookups", kind=kind, code=code, staff_id=staff_id)
            for kind, code, staff_id in keys
        ]


def make_edge_case_tables(seed):
    """Generate rows for every table. Only the table keys are guaranteed to be valid."""
    generator = _RowGenerator(seed)
    payments = generator.keyed(
        "crm_payments",
        [f"pay{n}" for n in range(400)],
        created_date=BOUNDARY_TIMESTAMPS[0],
    )
    tables = {
        "submissions": generator.keyed("submissions", range(1, 151)),
        "lead_reviews": generator.keyed("lead_reviews", range(200), stage="screening")
        + generator.keyed("lead_reviews", range(60), stage="editor"),
        "decisions": generator.keyed("decisions", range(1, 101)),
        "legacy_cases": generator.keyed("legacy_cases", IDS),
        "people": generator.keyed("people", IDS[:30]),
        "legacy_contracts": generator.with_repeats(
            [generator.row("legacy_contracts") for _ in range(30)]
        ),
        "billing": generator.with_repeats(
            [generator.row("billing") for _ in range(800)]
        ),
        "matters": generator.keyed("matters", MATTER_IDS),
        "intakes": generator.keyed("intakes", INTAKE_IDS),
        "crm_pages": generator.pages(),
        "crm_payments": generator.with_repeats(payments),
        "lookups": generator.lookups(),
    }
    for rows in tables.values():
        generator.random.shuffle(rows)
    return tables
