"""Rebuild nested CRM-style records from flat warehouse tables (the reverse of a sync)."""

from pyspark.sql import DataFrame, SparkSession

from caseload.operators.joins import as_parent_struct, join_codes, join_lookup
from caseload.operators.picks import first_per_key
from caseload.plans.codes import code_list
from caseload.sources.warehouse import Warehouse

MATTER_FIELDS = ("matter_number", "open_date", "status", "contract_total")
SPECIALIST_FIELDS = ("staff_id", "crm_user_id", "f_name", "l_name")


def nest_intake_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each intake with its ``matter`` and ``specialist`` as structs, null if unmatched.

    Staff entries are deduplicated by email address, keeping the lowest id.
    """
    tables = Warehouse(spark, data_dir)
    email_col = "strategy_specialist_email"
    staff = code_list(tables["lookups"], "staff", "work_email", *SPECIALIST_FIELDS)
    staff = first_per_key(staff, ["work_email"], ["staff_id"])
    specialists = as_parent_struct(
        staff, "work_email", email_col, "specialist", *SPECIALIST_FIELDS
    )
    matters = as_parent_struct(
        tables["matters"], "id", "matter_id", "matter", *MATTER_FIELDS
    )

    intakes = join_lookup(tables["intakes"], matters, "matter_id", row_id="id")
    return join_codes(intakes, specialists, email_col).select(
        "id", "name", "client_status", "matter_id", "matter", "specialist"
    )
