"""Structured Streaming jobs that incrementally update a table as files arrive.

No job uses a watermark, because late data must never be dropped. Each job processes all available
input, stops, and returns its table. When restarted with the same target directory, it resumes from
its checkpoint with no data loss or duplicates.
"""
