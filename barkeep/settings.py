"""Defaults of the archive job, as function-argument defaults."""

from __future__ import annotations

BASE_INTERVAL = "1m"
# Repair reloads this many days before the run's clock.
REPAIR_LOOKBACK_DAYS = 3
REPAIR_LOOKBACK_MS = REPAIR_LOOKBACK_DAYS * 86_400_000
# Rows per upstream page and backfill pages per series per run.
PAGE_ROWS = 1000
BACKFILL_STEPS = 2
# The clock of the test tables' scheduled run: 2026-05-20 00:00 UTC.
DEFAULT_AS_OF_MS = 1_779_235_200_000
