"""Analyses of receipts, deposits and duplicate or failed charges in the two payment ledgers."""
