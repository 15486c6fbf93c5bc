"""Lazy query plans over the law firm's tables, shared by the reports and analyses.

They expose more columns than most callers need; Spark's column pruning drops the rest at the scan.
"""
