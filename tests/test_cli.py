"""Tests for the command-line interface."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from caseload.cli import main
from caseload.jobs import discover_jobs
from caseload.sources.warehouse import read_table
from tests.support import collect_by_key, write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_loads_settings_file_and_does_not_overwrite_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, matters=[{"id": "m", "client_dob": date(2000, 6, 1)}]
    )
    settings_path = tmp_path / "settings.toml"
    output_dir = str(tmp_path / "result")
    settings_path.write_text("[reports]\nas_of = 2030-06-01\n")
    args = ["contracts_from_matters", "--data-dir", data_dir, "--output", output_dir]

    main([*args, "--settings", str(settings_path)])
    with pytest.raises(AnalysisException):
        main(args)
    assert collect_by_key(spark.read.parquet(output_dir), "matter_id", "age") == {
        "m": 30
    }


def test_computes_age_as_of_today(spark, tmp_path):
    birth_date = date(date.today().year - 40, 1, 1)
    data_dir = write_tables(tmp_path, matters=[{"id": "m", "client_dob": birth_date}])
    output_dir = str(tmp_path / "result")
    main(
        [
            "contracts_from_matters",
            "--data-dir",
            data_dir,
            "--output",
            output_dir,
            "--as-of",
            "today",
        ]
    )
    assert collect_by_key(spark.read.parquet(output_dir), "matter_id", "age") == {
        "m": 40
    }
