"""A register of case numbers across the three generations of contracts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.operators.picks import nulls_last
from caseload.operators.unions import conform_to_schema, union_distinct
from caseload.plans import contracts
from caseload.plans.matters import matter_facts
from caseload.settings import REPORT_DEFAULTS, ReportSettings
from caseload.sources.schemas import DATE, TEXT
from caseload.sources.views import publish_view
from caseload.sources.warehouse import Tables, Warehouse

CASE_VERSIONS_VIEW = "case_versions"
CASE_REGISTER_VIEW = "case_register"

_VERSION_LAYOUT = {
    "generation": TEXT,
    "source_id": TEXT,
    "case_number": TEXT,
    "recorded_date": DATE,
}


def case_register_view(
    spark: SparkSession, data_dir: str, *, settings: ReportSettings = REPORT_DEFAULTS
) -> DataFrame:
    """Publish the ``case_versions`` view and its dependent view ``case_register``.

    ``case_versions`` holds every distinct record of a case number across generations.
    ``case_register``, which is returned, holds each number's earliest record and version count.
    """
    return publish_case_register(Warehouse(spark, data_dir), settings)


def publish_case_register(warehouse: Warehouse, settings: ReportSettings) -> DataFrame:
    """Publish both views and return ``case_register``."""
    publish_view(
        warehouse, CASE_VERSIONS_VIEW, partial(case_versions, settings=settings)
    )
    return publish_view(warehouse, CASE_REGISTER_VIEW, _register_of_published_versions)


def _register_of_published_versions(warehouse: Warehouse) -> DataFrame:
    return case_register(warehouse.spark.table(CASE_VERSIONS_VIEW))


def case_versions(tables: Tables, settings: ReportSettings) -> DataFrame:
    """Return the distinct case number records with their generation, source ID and date."""

    def to_versions(
        df: DataFrame, generation: str, id_col: str | None, date_col: str
    ) -> DataFrame:
        return conform_to_schema(
            df,
            _VERSION_LAYOUT,
            generation=F.lit(generation),
            source_id=id_col,
            recorded_date=date_col,
        )

    entries = contracts.contract_entries(tables["decisions"], settings)
    client_list_df = contracts.client_list(tables["legacy_contracts"], settings)
    matters = matter_facts(tables["matters"], settings)
    return union_distinct(
        to_versions(entries, contracts.DECISION, "decision_id", "signing_date"),
        to_versions(client_list_df, contracts.CLIENT_LIST, None, "signing_date"),
        to_versions(matters, contracts.MATTER, "matter_id", "open_date"),
    )


def case_register(versions: DataFrame) -> DataFrame:
    """Return the earliest record and version count per case number, treating nulls as one group."""
    sort_key = F.struct(
        nulls_last("recorded_date"), "generation", nulls_last("source_id")
    )
    earliest_version = F.min_by(
        F.struct("generation", "source_id", "recorded_date"), sort_key
    )
    return (
        versions.groupBy("case_number")
        .agg(earliest_version.alias("first"), F.count("*").alias("versions"))
        .select("case_number", "first.*", "versions")
    )
