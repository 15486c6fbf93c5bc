import os
from functools import partial
from pathlib import Path

import pytest

from caseload.operators import skew
from caseload.session import build_session, session_conf
from tests.odd_tables import make_edge_case_tables
from tests.support import write_tables
from tests.worked import ExampleDataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving time to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("caseload tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code paths by disabling auto-broadcast and lowering the hot-key threshold."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 7)
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def unmerged_tasks(spark, monkeypatch):
    """Prevent small shuffle partitions from being coalesced so that task skew is observable."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_conf(spark, conf):
        yield


@pytest.fixture
def given(spark, tmp_path):
    """Return a factory that builds an ``ExampleDataset`` from input tables."""
    return partial(ExampleDataset, spark, tmp_path)
