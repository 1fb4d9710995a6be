"""Holes, first-gap rules, backfill starts and known upstream holes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from barkeep.operators.days import first_gap_by_days
from barkeep.operators.gaps import find_gaps, first_gap
from barkeep.operators.refresh import refresh_archive
from barkeep.plans import gaps as jobs
from barkeep.schema import BAR_SCHEMA
from barkeep.session import new_work_dir
from barkeep.sources.archive import BarArchive
from tests.helpers import assert_same_rows, data_dir, duckdb_result


def _keys(spark, times, symbol="A", interval="1m"):
    return spark.createDataFrame([(symbol, interval, t) for t in times], "symbol string, interval string, open_time long")


def _first(spark, times, lower, upper):
    bounds = spark.createDataFrame([("A", "1m", lower, upper)], "symbol string, interval string, lower long, upper long")
    return first_gap(_keys(spark, times).distinct(), bounds).first()["gap_start_ms"]


@pytest.mark.parametrize("times,lower,upper,expected", [
    ([0, 60000, 180000], 0, 240000, 120000),
    ([0, 60000], 300000, 600000, 300000),
    ([60000, 120000], 0, 240000, 0),
    ([0, 60000, 120000], 1, 240000, 1),
    ([0, 0, 60000, 180000, 360000], 0, 600000, 120000),
    ([0, 60000, 120000], 0, 120000, 180000),
    ([0, 30000, 90000], 0, 240000, 150000),
    ([], 5, 10, 5),
])
def test_first_gap_rules(spark, times, lower, upper, expected):
    assert _first(spark, times, lower, upper) == expected


def _brute_gaps(times, step=60000):
    keys = sorted(set(times))
    return sorted((a + step, b, -(-(b - a) // step) - 1) for a, b in zip(keys, keys[1:]) if b - a > step)


def test_gaps_cross_day_chunks(spark):
    day = 86_400_000
    times = [day - 120000, day - 60000, day + 120000, 3 * day]
    got = sorted((r["gap_start"], r["next_open_time"], r["missing_bars"])
                 for r in find_gaps(_keys(spark, times)).collect())
    assert got == _brute_gaps(times)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_gaps_match_brute_force_on_dirty_keys(spark, seed):
    # Made-up keys over three days: complete runs, holes, repeats and off-grid keys.
    rng = random.Random(seed)
    times = []
    for minute in range(3 * 1440):
        r = rng.random()
        if r < 0.85:
            times.append(minute * 60000)
        if r > 0.97:
            times.append(minute * 60000)  # a repeated key
        if 0.5 < r < 0.51:
            times.append(minute * 60000 + 30000)  # a key off the grid
    times += list(range(5 * 86_400_000, 5 * 86_400_000 + 600000, 60000))  # a complete run after a long hole
    got = sorted((r["gap_start"], r["next_open_time"], r["missing_bars"])
                 for r in find_gaps(_keys(spark, times)).collect())
    assert got == _brute_gaps(times)
    lower, upper = 7 * 60000, 5 * 86_400_000 + 300000
    inside = sorted(t for t in set(times) if lower <= t <= upper)
    holes = [a + 60000 for a, b in zip(inside, inside[1:]) if b - a > 60000]
    expected = lower if not inside or inside[0] > lower else (holes[0] if holes else inside[-1] + 60000)
    assert _first(spark, times, lower, upper) == expected


def test_calendar_label_fails_gap_check(spark):
    with pytest.raises(Exception, match="no fixed width"):
        find_gaps(_keys(spark, [0, 600000000], interval="1mo")).collect()


def test_approx_within_two_percent(spark):
    d = data_dir("sf0.1")
    approx = {(r["symbol"]): r["approx_bars"] for r in jobs.approx_distinct_minutes(spark, d).collect()}
    exact = {r["symbol"]: r["n"] for r in jobs.distinct_open_times(spark, d).groupBy("symbol")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(approx) == set(exact)
    for s, n in exact.items():
        assert abs(approx[s] - n) <= 0.02 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", [
    (jobs.distinct_open_times, jobs.DISTINCT_OPEN_TIMES_SQL, None),
    (jobs.find_gaps_job, jobs.FIND_GAPS_SQL, ["symbol", "interval", "gap_start"]),
    (jobs.coverage_report, jobs.COVERAGE_REPORT_SQL, ["symbol", "interval"]),
    (jobs.first_gap_start, jobs.FIRST_GAP_START_SQL, ["series_key"]),
    (jobs.backfill_start, jobs.BACKFILL_START_SQL, ["symbol", "interval"]),
    (jobs.backfill_start_skip_known_gaps, jobs.BACKFILL_START_SKIP_KNOWN_GAPS_SQL, ["symbol", "interval"]),
    (jobs.record_known_gaps, jobs.RECORD_KNOWN_GAPS_SQL, ["symbol", "interval", "gap_start_ms", "gap_end_ms"]),
])
def test_jobs_match_reference_sql(spark, folder, job, sql, key):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duckdb_result(sql, d), key=key)


def test_backfill_start_cursor_defaults(spark):
    from barkeep.operators.state import backfill_starts
    from barkeep.schema import MARKETS_SCHEMA, STATE_SCHEMA
    markets = spark.createDataFrame([("A", "A", "USD", True, None), ("B", "B", "USD", True, None),
                                     ("C", "C", "USD", True, None), ("D", "D", "USD", False, None)],
                                    MARKETS_SCHEMA)
    state = spark.createDataFrame([("A:1m", None, 77_000, None, None, None, None),
                                   ("B:1m", 2_500, None, None, None, None, None)], STATE_SCHEMA)
    keys = _keys(spark, [0, 60000], symbol="B")
    out = {r["symbol"]: (r["cursor_ms"], r["gap_start_ms"], r["start_ms"])
           for r in backfill_starts(lambda bounds: first_gap(keys, bounds), state, markets, 10_000_000).collect()}
    # no cursor: start 0 even with a known first time; a market without state starts at 0 too
    assert out["A"] == (0, None, 0) and out["C"] == (0, None, 0)
    # a saved cursor with nothing stored after it starts at the cursor
    assert out["B"] == (2_500, 2_500, 2_500)
    assert "D" not in out


@pytest.mark.parametrize("seed", [1, 2])
def test_summaries_give_the_gaps_of_a_full_scan(spark, seed):
    # Made-up loads over some days, each refreshing the summaries of the days it touches; then random bounds and known gaps.
    rng = random.Random(seed)
    day, archive, stored = 86_400_000, BarArchive(spark, new_work_dir(spark, "test-summaries")), {"A": set(), "B": set()}
    for _ in range(3):
        load = []
        for symbol, times in stored.items():
            start = rng.randrange(4 * 1440) * 60000
            new = {t for t in range(start, start + rng.randrange(3000) * 60000, 60000) if rng.random() < 0.9999}
            new |= {start + 30000} if rng.random() < 0.5 else set()
            times |= new
            load += [(symbol, "1m", t, 1.0, 1.0, 1.0, 1.0, 1.0, t, 1.0, 1, 1.0, 1.0) for t in new]
        bars = spark.createDataFrame(load, BAR_SCHEMA)
        archive.upsert(bars)
        refresh_archive(archive, bars, ["1h", "1w"])
    known = [("A", "1m", low, low + rng.randrange(5000) * 60000) for low in (rng.randrange(6 * 1440) * 60000 for _ in range(4))]
    listed = spark.createDataFrame(known, "symbol string, interval string, gap_start_ms long, gap_end_ms long")
    for _ in range(2):
        limits = {symbol: (rng.choice([min(times), rng.randrange(3 * day)]), rng.randrange(3 * day, 9 * day)) for symbol, times in stored.items()}
        bounds = spark.createDataFrame([(s, "1m", *limit) for s, limit in limits.items()], "symbol string, interval string, lower long, upper long")
        for gaps in (None, listed):
            found = {r["symbol"]: r["gap_start_ms"] for r in first_gap_by_days(archive, bounds, gaps).collect()}
            for symbol, (lower, upper) in limits.items():
                there = stored[symbol] | {t for s, _, a, b in known if gaps is not None and s == symbol for t in range(a, b, 60000)}
                inside = sorted(t for t in there if lower <= t <= upper)
                holes = [a + 60000 for a, b in zip(inside, inside[1:]) if b - a > 60000]
                assert found[symbol] == (lower if not inside or inside[0] > lower else (holes[0] if holes else inside[-1] + 60000))
