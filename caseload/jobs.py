"""Job discovery. A job is a public function in a job package taking ``(spark, data_dir, ...)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "caseload.sync",
    "caseload.streaming",
    "caseload.reports",
    "caseload.quality",
    "caseload.finance",
    "caseload.sales",
    "caseload.identity",
    "caseload.models",
    "caseload.extracts",
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by function name, in package order."""
    jobs = {}
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(get_module_jobs(importlib.import_module(module_info.name)))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    return {
        name: obj for name, obj in vars(module).items() if _is_job(obj, module.__name__)
    }


def _is_job(candidate: object, module_name: str) -> bool:
    return (
        inspect.isfunction(candidate)
        and candidate.__module__ == module_name
        and not candidate.__name__.startswith("_")
        and list(inspect.signature(candidate).parameters)[:2] == ["spark", "data_dir"]
    )
