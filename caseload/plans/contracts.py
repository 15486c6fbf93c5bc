"""Contracts from the two legacy sources: sales decisions and the manually maintained client list.

Both are joined to :func:`caseload.plans.cases.case_facts` on case number. Callers should enrich
the cases before this join, while there is still one row per case.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions.parsing import parse_money_text
from caseload.functions.rules import FAMILY, REMOVAL, bundle_share, flag, map_values
from caseload.operators.joins import join_codes, join_children, join_lookup
from caseload.operators.skew import HotKeys
from caseload.plans.cases import OPEN, case_numbers
from caseload.plans.codes import code_list, with_strategist_names
from caseload.plans.leads import is_contract, lead_forms
from caseload.settings import ReportSettings
from caseload.sources.warehouse import Tables

# The three generations of contracts.
DECISION = "decision"
CLIENT_LIST = "client_list"
MATTER = "matter"


def case_entries(decisions: DataFrame) -> DataFrame:
    """Explode decisions to one row per case. A decision with no cases gets null case fields."""
    renamed = decisions.withColumnsRenamed(
        {
            "id": "decision_id",
            "case_type_id": "own_case_type_id",
            "case_type": "own_case_type",
        }
    )
    return renamed.select("*", F.inline_outer("case_numbers")).drop("case_numbers")


def contract_entries(decisions: DataFrame, settings: ReportSettings) -> DataFrame:
    """Return the :func:`case_entries` of contracts, with contract amounts allocated to each."""
    share_sources = {
        "contract_total": "contract_price",
        "opening_deposit": "down_payment_amount",
        "initial_payment": "down_payment_received",
    }
    return case_entries(decisions.filter(is_contract(settings))).withColumns(
        {
            share: bundle_share(
                amount, "case_number", "bundle_case_contract", "contract_price"
            )
            for share, amount in share_sources.items()
        }
    )


def with_case_types(entries: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add department, sub-directory, sub-type and type from each entry's case type code.

    A decision with no decision-level code keeps its manually entered case type.
    """
    case_types = code_list(
        lookups,
        "case_type",
        "department",
        "sub_directory",
        "case_sub_type",
        "case_type",
        case_type_id="code",
    )
    return join_codes(entries, case_types, "case_type_id").withColumn(
        "case_type", F.nvl2("own_case_type_id", "case_type", "own_case_type")
    )


def decision_contracts(
    decisions: DataFrame, cases: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Join :func:`contract_entries` to ``cases``, which must have one row per identifier."""
    entries = contract_entries(decisions, settings)
    return join_lookup(entries, cases, "case_number", row_id="decision_id").withColumns(
        {
            "signing_date": F.coalesce("signing_date", F.to_date("case_created_at")),
            "legacy_case": F.isnotnull("legacy_id"),
            "is_signed": F.isnotnull("case_id"),
            "is_converted": flag(F.col("case_status") == OPEN),
        }
    )


def coalesce_contact_details() -> dict[str, Column]:
    """Return contact columns that use the legacy client profile and fall back to the web form."""
    return {
        "full_name": F.coalesce("full_name", "form_name"),
        "email": F.coalesce("email", "form_email"),
        "phone": F.coalesce("phone", "form_phone"),
        "client_id": F.coalesce("person_id", "form_person_id"),
        "residence_country": F.coalesce("residence_country", "form_country"),
        "portal_link": F.coalesce("portal_link", "form_portal_link"),
    }


def with_contacts(contracts: DataFrame, tables: Tables) -> DataFrame:
    """Fill null client details on decision contracts from the web form, and add staff names."""
    hot_keys = HotKeys(tables["decisions"], "submission_id")
    return with_forms_and_staff(contracts, tables, hot_keys).withColumns(
        coalesce_contact_details()
    )


def with_forms_and_staff(
    contracts: DataFrame, tables: Tables, hot_keys: HotKeys
) -> DataFrame:
    """Add web form columns and staff names to each decision contract."""
    forms = lead_forms(tables["submissions"])
    contracts = join_lookup(
        contracts, forms, "submission_id", row_id="decision_id", hot=hot_keys
    )
    return with_strategist_names(
        contracts,
        tables["lookups"],
        specialist="consulted_by_id",
        contract_author="contract_coordinator_author",
        contract_calls="contract_coordinator_calls_assigned",
    )


def client_list(legacy_contracts: DataFrame, settings: ReportSettings) -> DataFrame:
    """Standardise the client list and parse its free-text amounts as money, keeping every row."""
    departments = {settings.family_attorney_code: FAMILY}
    return legacy_contracts.select(
        F.col("unique_case_identifier").alias("case_number"),
        "signing_date",
        "case_type",
        F.col("case_name").alias("case_sub_type"),
        parse_money_text("contract_total").alias("contract_total"),
        parse_money_text(F.coalesce("deposit_amount", "initial_deposit")).alias(
            "opening_deposit"
        ),
        parse_money_text("initial_deposit").alias("initial_payment"),
        F.col("consultant_name").alias("specialist"),
        F.col("contract_coordinator").alias("contract_author"),
        F.col("contract_coordinator_calls").alias("contract_calls"),
        map_values("consult_attorney", departments, default=REMOVAL).alias(
            "department"
        ),
        "sub_directory",
        "referral_source",
        F.isnotnull("signing_date").alias("is_signed"),
    )


def client_list_contracts(
    tables: Tables, cases: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Deduplicate the :func:`client_list` and join each row to all cases with its case number."""
    client_rows = client_list(tables["legacy_contracts"], settings)
    contracts = join_children(
        client_rows.distinct(),
        cases,
        "case_number",
        row_id=client_rows.columns,
        child_id="case_id",
        hot=HotKeys(client_rows, "case_number"),
        hot_children=HotKeys(case_numbers(tables["legacy_cases"]), "case_number"),
    )
    return contracts.withColumns(
        {
            "signing_date": F.coalesce("signing_date", F.to_date("case_created_at")),
            "is_converted": flag(F.col("case_status") == OPEN),
        }
    )
