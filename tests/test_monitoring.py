"""Monitoring and research jobs, and what their results must not depend on."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from barkeep.operators.monitoring import series_digests
from barkeep.operators.outages import shared_outages
from barkeep.plans import archive, monitoring as jobs
from barkeep.sources.tables import read_stored_bars
from tests.helpers import assert_same_rows, data_dir, duckdb_result

PERIOD = ["symbol", "interval", "period", "period_start"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.shared_outages, jobs.SHARED_OUTAGES_SQL), (jobs.volume_spikes, jobs.VOLUME_SPIKES_SQL),
    (jobs.revision_ages, jobs.REVISION_AGES_SQL), (jobs.research_panel, jobs.RESEARCH_PANEL_SQL)])
def test_jobs_match_reference_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, data_dir(folder)), duckdb_result(sql, data_dir(folder)))


def test_outages_match_single_minutes(spark):
    # Made-up markets over two days; some minutes are missing almost everywhere, and one market pauses for long.
    rng, minute = random.Random(7), 60_000
    down = {t for start in rng.sample(range(2880), 12) for t in range(start, start + rng.randrange(40))}
    has = {m: {t for t in range(rng.randrange(200), 2880 - rng.randrange(200)) if rng.random() > (0.9 if t in down else 0.2)} for m in "ABCDE"}
    has["E"] -= set(range(700, 2000))
    rows = [(m, "1m", t * minute + rng.choice([0, 30_000])) for m, times in has.items() for t in times]
    state = {}
    for times in has.values():
        ordered = sorted(times)
        for a, b in zip(ordered, ordered[1:] + [ordered[-1] + 1]):
            for t in range(a, b if b - a - 1 <= 600 else a + 1):
                live, lacking = state.get(t, (0, 0))
                state[t] = live + 1, lacking + (t != a)
    expected, last = [], None
    for t in sorted(t for t, (live, lacking) in state.items() if lacking >= 2 and 2 * lacking > live):
        if last != t - 1:
            expected.append([t * minute, 0, 0, 0])
        expected[-1][1:] = [(t + 1) * minute, max(expected[-1][2], state[t][1]), expected[-1][3] + state[t][1]]
        last = t
    found = shared_outages(spark.createDataFrame(rows, "symbol string, interval string, open_time long"), 600 * minute)
    assert sorted(map(list, found.collect())) == expected and len(expected) > 3


def test_digests_differ_exactly_where_bars_do(spark):
    d = data_dir("odd")
    found = {(r["archive"], *[r[c] for c in PERIOD]): (r["bars"], r["digest"]) for r in jobs.archive_digest(spark, d).collect()}
    bars = {"before": read_stored_bars(spark, d), "after": archive.ingest_landed_pages(spark, d)}
    held: dict = {}
    for name, rows in bars.items():
        days = rows.groupBy("symbol", "interval", F.expr("open_time div 86400000 * 86400000").alias("day")).agg(F.collect_set(F.struct(*rows.columns)).alias("b"))
        for r in days.collect():
            held[name, r["symbol"], r["interval"], "day", r["day"]] = frozenset(map(tuple, r["b"]))
    assert set(held) == {key for key in found if key[3] == "day"}
    both = [key[1:] for key in held if key[0] == "before" and ("after", *key[1:]) in held]
    same = [held["before", *key] == held["after", *key] for key in both]
    assert same == [found["before", *key] == found["after", *key] for key in both] and True in same and False in same
    assert all(found[key][0] == len(rows) for key, rows in held.items())


def test_one_changed_value_changes_its_day_month_and_year_only(spark):
    stored = read_stored_bars(spark, data_dir("sf0.001")).cache()
    one = stored.where("open IS NOT NULL AND volume IS NOT NULL").orderBy("symbol", "open_time").first()
    hit = (F.col("symbol") == one["symbol"]) & (F.col("open_time") == one["open_time"])
    before = {tuple(r[c] for c in PERIOD): r["digest"] for r in series_digests(stored).collect()}
    assert before == {tuple(r[c] for c in PERIOD): r["digest"] for r in series_digests(stored.repartition(5)).collect()}
    for change in (F.col("open") + 1, F.lit(None).cast("double")):
        after = {tuple(r[c] for c in PERIOD): r["digest"] for r in series_digests(stored.withColumn("open", F.when(hit, change).otherwise(F.col("open")))).collect()}
        changed = [key for key in before if before[key] != after[key]]
        assert sorted(key[2] for key in changed) == ["day", "month", "year"] and {key[0] for key in changed} == {one["symbol"]}
