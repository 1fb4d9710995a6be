"""The scheduled update against a sequential brute-force model of the same run."""

from __future__ import annotations

import pytest

from barkeep.plans import update as jobs
from barkeep.plans.sqlparts import BAR_SELECT, PAGES_CTE, STORED_BARS_CTE
from barkeep.settings import DEFAULT_AS_OF_MS, REPAIR_LOOKBACK_MS
from tests.helpers import assert_same_rows, data_dir, duckdb_result

KEY = ["symbol", "interval", "open_time"]
STEP = 60000


class Model:
    """A one-series-at-a-time model: dicts of bars and state, loops over series."""

    def __init__(self, folder):
        d = data_dir(folder)
        self.upstream = duckdb_result(f"WITH {PAGES_CTE} SELECT {BAR_SELECT} FROM upstream", d)
        stored = duckdb_result(f"WITH {STORED_BARS_CTE} SELECT {BAR_SELECT} FROM stored", d)
        self.archive = {(r["symbol"], r["interval"], r["open_time"]): r for r in stored}
        self.state = {r["series_key"]: dict(r) for r in duckdb_result("SELECT * FROM series_state", d)}
        self.tracked = sorted({r["symbol"] for r in duckdb_result("SELECT symbol FROM markets WHERE tracked", d)})

    def _series_upstream(self, symbol):
        return sorted((r for r in self.upstream if r["symbol"] == symbol and r["interval"] == "1m"),
                      key=lambda r: r["open_time"])

    def _apply(self, symbol, rows, reason):
        for r in rows:
            self.archive[(r["symbol"], r["interval"], r["open_time"])] = r
        st = self.state.setdefault(f"{symbol}:1m", {"series_key": f"{symbol}:1m"})
        oldest = min(r["open_time"] for r in rows)
        newest = max(r["open_time"] for r in rows)
        first = st.get("first_open_time_ms")
        st["first_open_time_ms"] = oldest if first is None else min(first, oldest)
        st["latest_open_time_ms"] = max(st.get("latest_open_time_ms") or 0, newest)
        if reason == "backfill":
            st["backfill_cursor_ms"] = newest + 1
        else:
            st["last_repaired_through_ms"] = newest

    def first_gap(self, symbol, lower, upper):
        keys = sorted({k[2] for k in self.archive if k[0] == symbol and k[1] == "1m" and lower <= k[2] <= upper})
        if not keys or keys[0] > lower:
            return lower
        for a, b in zip(keys, keys[1:]):
            if b - a > STEP:
                return a + STEP
        return keys[-1] + STEP

    def start(self, symbol):
        st = self.state.get(f"{symbol}:1m", {})
        cursor = st.get("backfill_cursor_ms") or 0
        if cursor == 0:
            return 0
        lower = st.get("first_open_time_ms")
        lower = cursor if lower is None else lower
        return min(cursor, self.first_gap(symbol, lower, DEFAULT_AS_OF_MS))

    def repair(self):
        for s in self.tracked:
            rows = [r for r in self._series_upstream(s)
                    if DEFAULT_AS_OF_MS - REPAIR_LOOKBACK_MS <= r["open_time"] <= DEFAULT_AS_OF_MS]
            if rows:
                self._apply(s, rows, "repair")

    def backfill(self, symbol, page=1000):
        start = self.start(symbol)
        rows = [r for r in self._series_upstream(symbol) if r["open_time"] >= start][:page]
        if rows:
            self._apply(symbol, rows, "backfill")
        return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_update_matches_model(spark, folder):
    model = Model(folder)
    model.repair()
    for s in model.tracked:
        for _ in range(2):
            if not model.backfill(s):
                break
    assert_same_rows(jobs.daily_update(spark, data_dir(folder)), list(model.archive.values()), key=KEY)


def test_a_run_cut_off_anywhere_ends_like_an_unbroken_one(spark, monkeypatch):
    from barkeep.sources.archive import BarArchive
    d = data_dir("sf0.001")
    unbroken = jobs._run(spark, d, "test-unbroken", DEFAULT_AS_OF_MS)
    jobs.run_scheduled_update(unbroken)
    ws = jobs.archive_from_candles(spark, d, "test-cut-off")
    upsert, calls = BarArchive.upsert, []

    def failing(self, *args, **kwargs):
        calls.append(len(calls))
        if len(calls) in (1, 3, 6):  # before the first load, and between its base and derived bars
            raise InterruptedError
        return upsert(self, *args, **kwargs)

    monkeypatch.setattr(BarArchive, "upsert", failing)
    for attempt in range(4):
        run = jobs._resume(spark, d, ws, DEFAULT_AS_OF_MS)
        try:
            jobs.run_scheduled_update(run)
        except InterruptedError:
            continue
    assert attempt == 3 and len(calls) > 6
    assert_same_rows(ws.archive.read(), [r.asDict() for r in unbroken.archive.read().collect()], key=KEY)
    assert_same_rows(run.state, [r.asDict() for r in unbroken.state.collect()], key=["series_key"])


def test_stopping_after_every_load_changes_nothing(spark):
    d = data_dir("odd")
    ws = jobs.archive_from_candles(spark, d, "test-known-gaps")
    unbroken = jobs._resume(spark, d, ws, DEFAULT_AS_OF_MS, skip_known_gaps=True)
    jobs.run_scheduled_update(unbroken)
    assert_same_rows(jobs.resume_update(spark, d), [r.asDict() for r in unbroken.state.collect()], key=["series_key"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_until_done_matches_model(spark, folder):
    model = Model(folder)
    rounds = {s: 0 for s in model.tracked}
    while True:
        before = set(model.archive)
        added = set()
        for s in model.tracked:
            for r in model.backfill(s):
                if (r["symbol"], r["interval"], r["open_time"]) not in before:
                    added.add(s)
        for s in added:
            rounds[s] += 1
        if not added:
            break
    expected = []
    for s in model.tracked:
        st = model.state.get(f"{s}:1m", {})
        expected.append({"symbol": s, "interval": "1m", "rounds_loading": rounds[s],
                         "final_cursor_ms": st.get("backfill_cursor_ms"),
                         "stored_bars": sum(1 for k in model.archive if k[0] == s and k[1] == "1m")})
    assert_same_rows(jobs.backfill_until_done(spark, data_dir(folder)), expected, key=["symbol"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_step_matches_model(spark, folder):
    model = Model(folder)
    expected = []
    for s in model.tracked:
        start = model.start(s)
        cursor = model.state.get(f"{s}:1m", {}).get("backfill_cursor_ms")
        rows = model.backfill(s)
        newest = max((r["open_time"] for r in rows), default=None)
        expected.append({"symbol": s, "interval": "1m", "start_ms": start, "rows_loaded": len(rows),
                         "newest_open_time": newest, "new_cursor_ms": newest + 1 if rows else cursor})
    assert_same_rows(jobs.backfill_step(spark, data_dir(folder)), expected, key=["symbol"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_rows_match_reference_sql(spark, folder):
    d = data_dir(folder)
    assert_same_rows(jobs.repair_lookback(spark, d), duckdb_result(jobs.REPAIR_LOOKBACK_SQL, d), key=KEY)


def test_only_series_whose_load_changed_something_are_loaded_again(spark):
    loaded = [("NEW", "1m", 1), ("MOVED", "1m", 0), ("WIDER", "1m", 0), ("PINNED", "1m", 0), ("EMPTY", "1m", 0)]
    step = spark.createDataFrame(loaded, "symbol string, interval string, rows_new long")
    state = "series_key string, backfill_cursor_ms long, first_open_time_ms long"
    before = spark.createDataFrame([("NEW:1m", 5, 1), ("MOVED:1m", 5, 1), ("WIDER:1m", 5, None), ("PINNED:1m", 5, 1)], state)
    after = spark.createDataFrame([("NEW:1m", 5, 1), ("MOVED:1m", 6, 1), ("WIDER:1m", 5, 1), ("PINNED:1m", 5, 1)], state)
    again = jobs.unsettled_series(step, before, after).collect()
    assert sorted(row["symbol"] for row in again) == ["MOVED", "NEW", "WIDER"]
