"""Operators that turn a raw text corpus into training data for language models.

Each takes and returns DataFrames. ``caseload.llm.queries`` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""
