"""State merges, ranges, refresh of derived bars and run summaries."""

from __future__ import annotations

import pytest

from barkeep.plans import state as jobs
from tests.helpers import assert_same_rows, data_dir, duckdb_result

KEY = ["symbol", "interval", "open_time"]


def test_repair_range_bounds(spark):
    ranges = jobs.plan_repair_ranges(spark, data_dir("sf0.001"), as_of_ms=1_700_000_000_000).collect()
    assert ranges and all(r["end_ms"] - r["start_ms"] == 3 * 86_400_000 and r["end_ms"] == 1_700_000_000_000 for r in ranges)
    assert {r["reason"] for r in ranges} == {"repair"} and {r["interval"] for r in ranges} == {"1m"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", [
    (jobs.merge_series_state, jobs.MERGE_SERIES_STATE_SQL, ["series_key"]),
    (jobs.reconcile_state_from_archive, jobs.RECONCILE_STATE_SQL, ["series_key"]),
    (jobs.state_drift, jobs.STATE_DRIFT_SQL, ["series_key"]),
    (jobs.plan_repair_ranges, jobs.PLAN_REPAIR_RANGES_SQL, ["symbol"]),
    (jobs.slice_ranges_job, jobs.SLICE_RANGES_SQL, ["range_id", "rank"]),
    (jobs.pages_to_rollups, jobs.PAGES_TO_ROLLUPS_SQL, KEY),
    (jobs.refresh_derived, jobs.REFRESH_DERIVED_SQL, KEY),
    (jobs.rebuild_derived_archive, jobs.REBUILD_DERIVED_ARCHIVE_SQL, KEY),
    (jobs.initial_load, jobs.INITIAL_LOAD_SQL, ["series_key"]),
    (jobs.run_summary, jobs.RUN_SUMMARY_SQL, ["batch_seq"]),
])
def test_jobs_match_reference_sql(spark, folder, job, sql, key):
    d = data_dir(folder)
    df = job(spark, d)
    assert_same_rows(df, duckdb_result(sql, d), key=key, columns=df.columns)


def _write_tables(folder, candles, pages, targets):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from barkeep.schema import BAR_COLUMNS
    types = {"symbol": pa.string(), "interval": pa.string(), "open_time": pa.int64(), "close_time": pa.int64(),
             "number_of_trades": pa.int64()}
    bar_schema = pa.schema([(c, types.get(c, pa.float64())) for c in BAR_COLUMNS])
    pq.write_table(pa.Table.from_pylist(candles, schema=bar_schema), f"{folder}/candles.parquet")
    page_schema = pa.schema([("page_id", pa.int64()), ("symbol", pa.string()), ("interval", pa.string()),
                             ("batch_seq", pa.int64()), ("landed_at", pa.timestamp("us", tz="UTC")),
                             ("payload", pa.string())])
    pq.write_table(pa.Table.from_pylist(pages, schema=page_schema), f"{folder}/kline_pages.parquet")
    pq.write_table(pa.Table.from_pylist(targets, schema=pa.schema([("label", pa.string()), ("enabled", pa.bool_())])),
                   f"{folder}/target_intervals.parquet")


def test_run_summary_over_several_runs(spark, tmp_path):
    import datetime as dt
    t0 = dt.datetime(2026, 5, 20, tzinfo=dt.timezone.utc)

    def row(t, close):
        c = "null" if close is None else f'"{close}"'
        return f'[{t}, "1", "2", "0.5", {c}, "1", {t + 59999}, "1", 3, "1", "1"]'

    def bar(t):
        return {"symbol": "A", "interval": "1m", "open_time": t, "open": 1.0, "high": 2.0, "low": 0.5,
                "close": 1.5, "volume": 1.0, "close_time": t + 59999, "quote_asset_volume": 1.0,
                "number_of_trades": 1, "taker_buy_base_asset_volume": 1.0, "taker_buy_quote_asset_volume": 1.0}

    # Made-up runs: run 1 fills two five-minute buckets, run 2 blanks every close
    # of the first bucket, and a late page of run 1 lands after run 2.
    pages = [
        {"page_id": 1, "symbol": "A", "interval": "1m", "batch_seq": 1, "landed_at": t0,
         "payload": "[" + ", ".join(row(60000 * i, 2.0) for i in range(10)) + "]"},
        {"page_id": 2, "symbol": "A", "interval": "1m", "batch_seq": 2, "landed_at": t0 + dt.timedelta(hours=1),
         "payload": "[" + ", ".join(row(60000 * i, None) for i in range(5)) + "]"},
        {"page_id": 3, "symbol": "A", "interval": "1m", "batch_seq": 1, "landed_at": t0 + dt.timedelta(hours=2),
         "payload": "[" + row(0, 7.0) + "]"},
        {"page_id": 4, "symbol": "A", "interval": "1m", "batch_seq": 3, "landed_at": t0, "payload": "[]"},
        {"page_id": 5, "symbol": "A", "interval": "1m", "batch_seq": 3, "landed_at": t0, "payload": None},
    ]
    _write_tables(str(tmp_path), [bar(600000), bar(660000)], pages,
                  [{"label": "5m", "enabled": True}, {"label": "1h", "enabled": True}])
    got = {r["batch_seq"]: r for r in jobs.run_summary(spark, str(tmp_path)).collect()}
    expected = {r["batch_seq"]: r for r in duckdb_result(jobs.RUN_SUMMARY_SQL, str(tmp_path))}
    assert set(got) == set(expected) == {1, 2, 3}
    for b in got:
        for c in ("requests", "rejected", "empty", "rows_received", "rows_written"):
            assert got[b][c] == expected[b][c], (b, c)
    # run 2 leaves the first five-minute bucket without a close: 5 rows + 1 hour bar
    assert got[2]["rows_written"] == 5 + 1
    assert (got[3]["requests"], got[3]["rejected"], got[3]["empty"]) == (2, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_over_full_rollup_equals_rebuild(spark, folder):
    from barkeep.operators.batches import touched_buckets
    from barkeep.operators.refresh import refresh_buckets
    from barkeep.operators.resample import resample
    from barkeep.plans.workspace import Workspace
    from barkeep.sources.pages import decoded_bars
    from barkeep.sources.tables import read_stored_bars, read_table

    d = data_dir(folder)
    labels = ["5m", "10m", "30m", "1h", "1d", "1w", "1mo", "1yr"]
    stored = read_stored_bars(spark, d)
    decoded = decoded_bars(read_table(spark, d, "kline_pages")).checkpoint(eager=True)
    ws = Workspace.create(spark, "test-refresh-law")
    ws.archive.write_new(stored.unionByName(resample(stored, labels)))
    ws.archive.upsert(decoded)
    fresh = refresh_buckets(ws.archive.read_bars(intervals=["1m"]), decoded, labels).checkpoint(eager=True)
    ws.archive.upsert(fresh, removals=touched_buckets(decoded, labels))
    rebuilt = resample(ws.archive.read_bars(intervals=["1m"]), labels)
    assert_same_rows(ws.archive.read_bars(intervals=labels), [r.asDict() for r in rebuilt.collect()], key=KEY)


def test_daily_bars_do_not_depend_on_the_session_zone(spark):
    from barkeep.plans import bars
    d = data_dir("odd")
    utc = sorted(bars.resample_daily(spark, d).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = sorted(bars.resample_daily(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == shifted
