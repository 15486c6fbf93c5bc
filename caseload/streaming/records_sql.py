"""DuckDB reference queries for the streaming syncs, whose output must match the batch syncs."""

from caseload.sync.records_sql import SYNC_INTAKES, SYNC_MATTERS

STREAM_SYNC_INTAKES = SYNC_INTAKES
STREAM_SYNC_MATTERS = SYNC_MATTERS
