"""Run as ``python -m caseload``, or pass this file to ``spark-submit``."""

from caseload.cli import main

if __name__ == "__main__":
    main()
