"""Filling holes, against a minute-by-minute count."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from barkeep.operators.gap_fill import account_for_gaps, bars_in_gaps
from barkeep.operators.gaps import find_gaps
from barkeep.operators.spans import disjoint
from barkeep.plans import gaps as jobs
from barkeep.schema import BAR_SCHEMA
from barkeep.sources.tables import read_table
from tests.helpers import assert_same_rows, data_dir, duckdb_result

MINUTE, DAY = 60_000, 86_400_000
HOLE = ["symbol", "interval", "gap_start"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, folder):
    found = jobs.fill_gaps(spark, data_dir(folder))
    assert_same_rows(found, duckdb_result(jobs.FILL_GAPS_SQL, data_dir(folder)), key=HOLE)
    assert found.where("missing_minutes != filled + upstream_lacks + unfetched").isEmpty()


def test_a_second_run_adds_nothing(spark):
    d = data_dir("sf0.001")
    ws = jobs.archive_from_candles(spark, d, "test-fill-twice")
    tables = [read_table(spark, d, name) for name in ("kline_pages", "markets", "known_gaps")]
    before = ws.archive.read(intervals=["1m"]).count()
    filled = jobs.fill_archive_gaps(ws, *tables, ["1h", "1w"])
    after = ws.archive.read(intervals=["1m"]).count()
    assert filled.agg(F.sum("filled")).first()[0] <= after - before and after > before
    again = jobs.Workspace(spark, f"{ws.root}/again")
    again.archive.write_new(ws.archive.read_bars())
    assert jobs.fill_archive_gaps(again, *tables, ["1h"]).where("filled > 0").isEmpty()
    assert again.archive.read(intervals=["1m"]).count() == after


def test_random_spans_match_single_minutes(spark):
    # Made-up series over some days: stored and upstream minutes, some off the grid, and overlapping known gaps.
    rng = random.Random(4)
    minutes = range(0, 5 * DAY, MINUTE)
    stored = {t for t in minutes if rng.random() < 0.01} | {DAY + 30_000}
    upstream = {t for t in minutes if rng.random() < 0.2} | {2 * DAY + 30_000}
    known = [(low, low + MINUTE * rng.randrange(3000)) for low in rng.sample(minutes, 25)] * 2
    keys = spark.createDataFrame([("A", "1m", t) for t in stored], "symbol string, interval string, open_time long")
    bars = spark.createDataFrame([("A", "1m", t, 1.0, 1.0, 1.0, 1.0, 1.0, t, 1.0, 1, 1.0, 1.0) for t in upstream], BAR_SCHEMA)
    listed = spark.createDataFrame([("A", "1m", *gap) for gap in known], "symbol string, interval string, gap_start_ms long, gap_end_ms long")
    gaps = find_gaps(keys)
    times = sorted(stored)
    expected = []
    for low, high in zip(times, times[1:]):
        missing = [t for t in range(low // MINUTE * MINUTE + MINUTE, high, MINUTE)]
        if high - low > MINUTE:
            lacks = sum(1 for t in missing if t not in upstream and any(a <= t < b for a, b in known))
            filled = sum(1 for t in missing if t in upstream)
            expected.append(("A", "1m", low + MINUTE, high, len(missing), filled, lacks, len(missing) - filled - lacks))
    found = account_for_gaps(gaps, bars_in_gaps(gaps, bars), listed)
    assert sorted(map(tuple, found.collect())) == expected
    spans = disjoint(listed.withColumnsRenamed({"gap_start_ms": "since", "gap_end_ms": "until"})).orderBy("since").collect()
    covered = {t for a, b in known for t in range(a, b, MINUTE)}
    assert [t for s in spans for t in range(s.since, s.until, MINUTE)] == sorted(covered)
