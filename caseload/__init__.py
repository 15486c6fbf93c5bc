"""Spark jobs for a law practice's leads, contracts and payments.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. ``caseload.jobs`` lists
them, and ``python -m caseload`` runs them.
"""
