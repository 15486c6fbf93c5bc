"""Data quality checks for issues that the syncs and the reports' outer joins would hide."""
