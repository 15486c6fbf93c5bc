"""The nightly run of all sync and repair jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.operators.unions import conform_to_schema
from caseload.settings import SYNC_DEFAULTS, SyncSettings
from caseload.sources.schemas import INT, BIGINT, TEXT
from caseload.sources.snapshots import next_version
from caseload.sources.views import refreshing_once
from caseload.sources.warehouse import Warehouse
from caseload.sync.deposits import DEPOSIT_SYNC
from caseload.sync.records import INTAKE_SYNC, MATTER_SYNC
from caseload.sync.repairs import ADDRESS_REPAIR, CRM_ID_REPAIR

log = logging.getLogger(__name__)

RUN_LOG = "run_log"

# Deposits must cover newly synced matters, and the address repair needs the backfilled intake ids.
STEPS = (INTAKE_SYNC, MATTER_SYNC, DEPOSIT_SYNC, CRM_ID_REPAIR, ADDRESS_REPAIR)

_RUN_LOG_SCHEMA = {
    "run_id": TEXT,
    "step_no": INT,
    "job": TEXT,
    "target": TEXT,
    "rows_before": BIGINT,
    "rows_after": BIGINT,
    "rows_inserted": BIGINT,
    "rows_changed": BIGINT,
}


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    *,
    run_id: str | None = None,
    settings: SyncSettings = SYNC_DEFAULTS,
) -> DataFrame:
    """Run the five sync and repair jobs in order and return one audit row per job.

    A step is complete once its table has a commit receipt with this run's id. A failed step aborts
    the run, and rerunning with the same ``target_dir`` resumes from that step. If ``run_id`` is
    omitted, runs are numbered sequentially, and the number advances only after the run has been
    recorded in the ``run_log`` table.
    """
    warehouse = Warehouse.for_writing(spark, data_dir, target_dir)
    run_log = warehouse.table(RUN_LOG)
    run_id = run_id or f"run-{next_version(run_log.current())}"

    entries = []
    with refreshing_once(warehouse):
        for step_no, step in enumerate(STEPS, start=1):
            receipt = warehouse.table(step.table).receipt(step.job)
            if receipt.get("run_id") == run_id:
                log.info("%s has already finished in %s", step.job, run_id)
            else:
                receipt = step.run(warehouse, settings, run_id=run_id)
            entry = {
                **receipt,
                "step_no": step_no,
                "job": step.job,
                "target": step.table,
            }
            entries.append(
                F.struct(*(F.lit(entry[name]).alias(name) for name in _RUN_LOG_SCHEMA))
            )

    audit_df = spark.range(1, numPartitions=1).select(F.inline(F.array(*entries)))
    run_log.apply_changes(
        conform_to_schema(audit_df, _RUN_LOG_SCHEMA), key=["run_id", "step_no"]
    )
    return run_log.read().filter(F.col("run_id") == run_id).drop("run_id")
