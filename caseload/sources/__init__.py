"""Readers and writers for Parquet tables, CRM export pages, databases and published snapshots."""
