"""Explicit schemas for all input tables. Schema inference is never used."""

from collections.abc import Mapping

from caseload.functions.money import MONEY

TEXT = "string"
INT = "int"
BIGINT = "bigint"
BOOLEAN = "boolean"
DATE = "date"
TIMESTAMP = "timestamp_ntz"

# Ordered mapping of column names to Spark SQL types.
Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string accepted by Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def _array_of_structs(**fields: str) -> str:
    return f"array<struct<{to_ddl(fields)}>>"


SUBMISSIONS = {
    "id": BIGINT,
    "first_name": TEXT,
    "last_name": TEXT,
    "email": TEXT,
    "phone_number": TEXT,
    "person_id": BIGINT,
    "portal_link": TEXT,
    "residence_country": TEXT,
    "marketing_source": TEXT,
    "initial_submission_date": TIMESTAMP,
    "form_filled_date": TIMESTAMP,
    "crm_intake_id": TEXT,
    "crm_account_id": TEXT,
    "street_address": TEXT,
    "street_address_2": TEXT,
    "city": TEXT,
    "state": TEXT,
    "zip_code": TEXT,
}

LEAD_REVIEWS = {
    "id": BIGINT,
    "stage": TEXT,
    "submission_id": BIGINT,
    "time_stamp": TIMESTAMP,
    "intake_result_id": INT,
    "appointment_date": TIMESTAMP,
    "screener_owner": TEXT,
    "call_type": TEXT,
}

DECISIONS = {
    "id": BIGINT,
    "submission_id": BIGINT,
    "status_id": INT,
    "decided_at": "timestamp_ltz",
    "consulta_date": DATE,
    "signing_date": DATE,
    "case_type_id": INT,
    "case_type": TEXT,
    "contract_price": MONEY,
    "down_payment_amount": MONEY,
    "down_payment_received": MONEY,
    "deposit_received_date": DATE,
    "bundle_case_contract": BOOLEAN,
    "primary_portal_url": TEXT,
    "consulted_by_id": BIGINT,
    "contract_coordinator_author": BIGINT,
    "contract_coordinator_calls_assigned": BIGINT,
    "not_converted_reason": INT,
    "reason_for_dnq_id": INT,
    "case_numbers": _array_of_structs(
        case_number=TEXT,
        case_type_id=INT,
        legacy_id=BIGINT,
        case_number_client_count=INT,
    ),
}

LEGACY_CASES = {
    "id": BIGINT,
    "case_number": TEXT,
    "case_number_identifier": TEXT,
    "case_status": TEXT,
    "client": TEXT,
    "created_at": TIMESTAMP,
    "timeline": _array_of_structs(activity=TEXT, instant=TIMESTAMP),
    "tasks": _array_of_structs(name=TEXT, assigned_to=INT, completed_at=TIMESTAMP),
}

PEOPLE = {
    "id": BIGINT,
    "full_name": TEXT,
    "email_or_alt_email": TEXT,
    "phone": TEXT,
    "date_of_birth": TEXT,
    "country_birth": TEXT,
    "country_mailing": TEXT,
    "address_line_mailing": TEXT,
    "city_mailing": TEXT,
    "state_mailing": TEXT,
    "zip_mailing": TEXT,
    "contract_numbers": "array<string>",
}

LEGACY_CONTRACTS = {
    "unique_case_identifier": TEXT,
    "signing_date": DATE,
    "case_type": TEXT,
    "case_name": TEXT,
    "contract_total": TEXT,
    "initial_deposit": TEXT,
    "deposit_amount": TEXT,
    "consultant_name": TEXT,
    "contract_coordinator": TEXT,
    "contract_coordinator_calls": TEXT,
    "consult_attorney": TEXT,
    "sub_directory": TEXT,
    "referral_source": TEXT,
}

BILLING = {
    "case_id": BIGINT,
    "amount": "double",
    "payment_status": TEXT,
    "paid_on": TIMESTAMP,
    "created_at": TIMESTAMP,
}

MATTERS = {
    "id": TEXT,
    "matter_number": TEXT,
    "intake_id": TEXT,
    "intake_name": TEXT,
    "open_date": DATE,
    "client_full_name": TEXT,
    "client_legacy_id": TEXT,
    "client_account_number": TEXT,
    "client_dob": DATE,
    "client_phone_number": TEXT,
    "client_email": TEXT,
    "client_address": TEXT,
    "client_birth_country": TEXT,
    "client_residence_country": TEXT,
    "intake_signed_date": TIMESTAMP,
    "display_name": TEXT,
    "department": TEXT,
    "case_type": TEXT,
    "case_sub_type": TEXT,
    "sub_sub_type": TEXT,
    "status": TEXT,
    "contract_total": MONEY,
    "matter_fee_paid": MONEY,
    "initial_deposit_total": MONEY,
    "initial_deposit_paid": MONEY,
    "filing_fee_total": MONEY,
    "filing_fee_paid": MONEY,
    "strategy_specialist": TEXT,
    "contract_coordinator": TEXT,
    "created_by_id": TEXT,
    "consulta_scheduled_date": TIMESTAMP,
    "created_timestamp": TIMESTAMP,
    "marketing_source": TEXT,
    "iolta_deposits_total": MONEY,
    "sub_directory": TEXT,
    "client_zip_code": TEXT,
}

INTAKES = {
    "id": TEXT,
    "name": TEXT,
    "created_date": TIMESTAMP,
    "created_by_email": TEXT,
    "consulta_qa_status": TEXT,
    "consulta_qa_email": TEXT,
    "consulta_qa_name": TEXT,
    "client_name": TEXT,
    "client_phone": TEXT,
    "client_email": TEXT,
    "client_age": INT,
    "client_billing_postal_code": TEXT,
    "consulta_scheduled_date": TIMESTAMP,
    "client_status": TEXT,
    "strategy_specialist_email": TEXT,
    "strategy_specialist_name": TEXT,
    "strategy_specialist_status": TEXT,
    "strategy_analyst_status": TEXT,
    "matter_total_contract_amount": MONEY,
    "down_payment_total": MONEY,
    "down_payment_paid": MONEY,
    "matter_id": TEXT,
    "dnq": BOOLEAN,
    "reason_for_dnq": TEXT,
    "last_modified_by_name": TEXT,
    "last_modified_date": TIMESTAMP,
    "contract_signing_date": TIMESTAMP,
    "intake_case_type": TEXT,
    "refund_request": BOOLEAN,
    "contract_status": TEXT,
    "not_converted_reason": TEXT,
    "converted_date": TIMESTAMP,
    "marketing_source": TEXT,
    "referred_by_name": TEXT,
    "referred_by_client_number": TEXT,
}

CRM_PAGES = {
    "page_id": BIGINT,
    "crm_object": TEXT,
    "fetched_at": TIMESTAMP,
    "body": TEXT,
}

CRM_PAYMENTS = {
    "id": TEXT,
    "matter_id": TEXT,
    "amount": MONEY,
    "payment_date": DATE,
    "status": TEXT,
    "invoice_type": TEXT,
    "created_date": TIMESTAMP,
}

LOOKUPS = {
    "kind": TEXT,
    "code": INT,
    "staff_id": BIGINT,
    "name": TEXT,
    "crm_user_id": TEXT,
    "f_name": TEXT,
    "l_name": TEXT,
    "work_email": TEXT,
    "team_name": TEXT,
    "office_location_name": TEXT,
    "user_type": TEXT,
    "case_type": TEXT,
    "case_sub_type": TEXT,
    "department": TEXT,
    "sub_directory": TEXT,
    "zip_code": TEXT,
    "office_code": TEXT,
}

TABLES: Mapping[str, Schema] = {
    "submissions": SUBMISSIONS,
    "lead_reviews": LEAD_REVIEWS,
    "decisions": DECISIONS,
    "legacy_cases": LEGACY_CASES,
    "people": PEOPLE,
    "legacy_contracts": LEGACY_CONTRACTS,
    "billing": BILLING,
    "matters": MATTERS,
    "intakes": INTAKES,
    "crm_pages": CRM_PAGES,
    "crm_payments": CRM_PAYMENTS,
    "lookups": LOOKUPS,
}
