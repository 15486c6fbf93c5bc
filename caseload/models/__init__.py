"""Spark ML models, each trained on historical rows, saved, and reloaded to score later rows."""
