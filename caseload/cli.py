"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from caseload.jobs import Job, discover_jobs
from caseload.session import build_session
from caseload.settings import REPORT_DEFAULTS, ReportSettings, SyncSettings, read_day
from caseload.sources.warehouse import Warehouse
from caseload.views import register_views

# Maps each settings class to its table in the TOML settings file.
_SETTINGS_TABLES = {ReportSettings: "reports", SyncSettings: "sync"}
_AS_OF_DEST = "settings_as_of"
_VALUE_PARSERS = {date: read_day, datetime: datetime.fromisoformat}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the requested job, then write its result as Parquet or print it."""
    jobs = jobs or {**discover_jobs(), "sql": sql, "receipts": receipts}
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    num_rows = options.pop("show")
    if as_of := options.pop(_AS_OF_DEST, None):
        options["settings"] = replace(options["settings"], as_of=as_of)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("caseload").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session(f"caseload {job.__name__}")
    result = job(spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)


def sql(
    spark: SparkSession,
    data_dir: str,
    *,
    query: str,
    settings: ReportSettings = REPORT_DEFAULTS,
) -> DataFrame:
    """Run a Spark SQL query over the tables and the report views."""
    register_views(spark, data_dir, settings=settings)
    return spark.sql(query)


def receipts(spark: SparkSession, target_dir: str, *, table: str) -> DataFrame:
    """Return the audit log of job row counts for a published table, latest version first."""
    audit_log = Warehouse(spark, target_dir).table(table).receipt_log()
    return audit_log.orderBy(audit_log.version.desc(), "name")


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="caseload", description="Run one of the jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def read_settings(
    defaults: ReportSettings | SyncSettings, path: str
) -> ReportSettings | SyncSettings:
    """Return the defaults with overrides from a TOML file's ``[reports]`` or ``[sync]`` table."""
    with open(path, "rb") as file:
        return replace(
            defaults, **tomllib.load(file).get(_SETTINGS_TABLES[type(defaults)], {})
        )


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parameters = inspect.signature(job).parameters
    for parameter in list(parameters.values())[1:]:
        option = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if type(default) in _SETTINGS_TABLES:
            reader = partial(read_settings, default)
            parser.add_argument(
                option, type=reader, default=default, metavar="TOML_FILE"
            )
            if type(default) is ReportSettings and "as_of" not in parameters:
                parser.add_argument(
                    "--as-of", dest=_AS_OF_DEST, type=read_day, metavar="DATE|today"
                )
            continue
        # For annotations such as "str | None" or "Sequence[str]", use the first type argument.
        value_type = (*get_args(parameter.annotation), parameter.annotation)[0]
        required = default is parameter.empty
        parser.add_argument(
            option,
            type=_VALUE_PARSERS.get(value_type, value_type),
            nargs="+" if isinstance(default, tuple) else None,
            required=required,
            default=default,
            help=None if required or default is None else "default: %(default)s",
        )
    parser.add_argument(
        "--output", metavar="NEW_FOLDER", help="write the result here as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
