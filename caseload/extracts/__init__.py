"""Diagnostic extracts that each run a single sync or report step over a full table.

Use them to trace an unexpected value back to the rule that produced it. They share their logic
with the sync and report jobs.
"""
