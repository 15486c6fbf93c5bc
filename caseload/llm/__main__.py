"""Command-line entry point for the corpus jobs."""

from caseload.cli import main
from caseload.jobs import get_module_jobs
from caseload.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
