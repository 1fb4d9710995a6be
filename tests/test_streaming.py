"""Streaming jobs: final results, micro-batch boundaries, late pages and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barkeep.operators.versions import apply_batch
from barkeep.schema import PAGES_SCHEMA
from barkeep.session import new_work_dir
from barkeep.sources.archive import BarArchive
from barkeep.sources.pages import decoded_bars
from barkeep.sources.tables import read_stored_bars, read_table
from barkeep.streaming import jobs
from barkeep.streaming.archive_stream import ArchiveStream, page_stream
from tests.helpers import assert_same_rows, data_dir, duckdb_result

KEY = ["symbol", "interval", "open_time"]
T0 = dt.datetime(2026, 5, 20, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", [
    (jobs.stream_update, jobs.STREAM_UPDATE_SQL, KEY),
    (jobs.stream_decode_pages, jobs.STREAM_DECODE_PAGES_SQL, ["page_id", "position"]),
    (jobs.stream_hourly_bars, jobs.STREAM_HOURLY_BARS_SQL, KEY),
    (jobs.stream_series_state, jobs.STREAM_SERIES_STATE_SQL, ["series_key"]),
    (jobs.stream_gap_monitor, jobs.STREAM_GAP_MONITOR_SQL, ["symbol", "interval", "gap_start"]),
])
def test_stream_results_match_reference_sql(spark, folder, job, sql, key):
    d = data_dir(folder)
    df = job(spark, d)
    expected = duckdb_result(sql, d)
    columns = [c for c in df.columns if c in expected[0]] if expected else df.columns
    assert_same_rows(df, expected, key=key, columns=columns)


@pytest.mark.parametrize("job", [jobs.stream_update, jobs.stream_decode_pages, jobs.stream_hourly_bars,
                                 jobs.stream_series_state, jobs.stream_gap_monitor])
def test_a_folder_of_part_files_streams_like_one_file(spark, tmp_path, job):
    source = data_dir("sf0.001")
    for name in os.listdir(source):
        if name != "kline_pages.parquet":
            (tmp_path / name).symlink_to(os.path.join(source, name))
    read_table(spark, source, "kline_pages").repartition(3).write.parquet(str(tmp_path / "kline_pages.parquet"))
    assert_same_rows(job(spark, str(tmp_path)), [r.asDict() for r in job(spark, source).collect()])


def _row(t, close):
    return f'[{t}, "1", "2", "0.5", "{close}", "1", {t + 59999}, "1", 3, "1", "1"]'


def _page(pid, seq, landed_s, times, close):
    payload = "[" + ", ".join(_row(t, close) for t in times) + "]"
    return (pid, "A", "1m", seq, T0 + dt.timedelta(seconds=landed_s), payload)


def test_restart_and_late_pages_match_batch_ingest(spark):
    # Pages land over three files; the last file brings a late page of an
    # older run (batch 1) that must not override batch 2's versions.
    files = [
        [_page(1, 1, 0, [0, 60000, 120000], 10.0), _page(2, 2, 10, [60000], 20.0)],
        [_page(3, 2, 20, [180000, 300000], 30.0), (4, "A", "1m", 2, T0, None)],
        [_page(5, 1, 30, [60000, 240000], 40.0)],
    ]
    landing = new_work_dir(spark, "test-landing")
    root = new_work_dir(spark, "test-stream")
    archive = BarArchive(spark, f"{root}/archive")
    checkpoint = f"{root}/_checkpoint"
    job = ArchiveStream(spark, root, archive, labels=["5m", "1h"])
    for i, rows in enumerate(files[:2]):
        spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1).write.parquet(f"{landing}/f{i}")
    job.run(page_stream(spark, f"{landing}/*", max_files_per_trigger=1), checkpoint)
    # a stop, then one more file lands and the query resumes
    spark.createDataFrame(files[2], PAGES_SCHEMA).coalesce(1).write.parquet(f"{landing}/f2")
    job.run(page_stream(spark, f"{landing}/*", max_files_per_trigger=1), checkpoint)
    every = spark.createDataFrame([p for rows in files for p in rows], PAGES_SCHEMA)
    expected = apply_batch(spark.createDataFrame([], archive.read_bars().schema), decoded_bars(every))
    got = archive.read_bars(intervals=["1m"])
    assert_same_rows(got, [r.asDict() for r in expected.collect()], key=KEY)
    closes = {r["open_time"]: r["close"] for r in got.collect()}
    assert closes[60000] == 20.0 and closes[240000] == 40.0
    quarantined = spark.read.parquet(f"{root}/quarantine/*").collect()
    assert [r["page_id"] for r in quarantined] == [4]
    # derived bars equal a rebuild over the final base bars
    from barkeep.operators.resample import resample
    rebuilt = resample(got, ["5m", "1h"])
    assert_same_rows(archive.read_bars(intervals=["5m", "1h"]), [r.asDict() for r in rebuilt.collect()], key=KEY)


def test_stream_equals_batch_ingest_on_tables(spark):
    d = data_dir("sf0.001")
    expected = apply_batch(read_stored_bars(spark, d), decoded_bars(read_table(spark, d, "kline_pages")))
    got = jobs.stream_update(spark, d)
    assert_same_rows(got, [r.asDict() for r in expected.collect()], key=KEY)
    assert got.where(F.col("interval") != "1m").count() == 0


def test_continuous_trigger_applies_new_files(spark):
    landing = new_work_dir(spark, "test-landing-continuous")
    root = new_work_dir(spark, "test-stream-continuous")
    archive = BarArchive(spark, f"{root}/archive")
    job = ArchiveStream(spark, root, archive, labels=["1h"])
    spark.createDataFrame([_page(1, 1, 0, [0, 60000], 10.0)], PAGES_SCHEMA).coalesce(1).write.parquet(f"{landing}/f0")
    query = job.run(page_stream(spark, f"{landing}/*"), processing_time="1 second")
    try:
        query.processAllAvailable()
        spark.createDataFrame([_page(2, 2, 5, [60000, 120000], 20.0)], PAGES_SCHEMA).coalesce(1).write.parquet(
            f"{landing}/f1")
        query.processAllAvailable()
    finally:
        query.stop()
    closes = {r["open_time"]: r["close"] for r in archive.read_bars(intervals=["1m"]).collect()}
    assert closes == {0: 10.0, 60000: 20.0, 120000: 20.0}
    assert archive.read_bars(intervals=["1h"]).first()["close"] == 20.0


def test_decoded_rows_once_across_restart_and_replayed_epoch(spark):
    from barkeep.streaming import versions
    landing = new_work_dir(spark, "test-landing-decode")
    root = new_work_dir(spark, "test-stream-decode")
    job = ArchiveStream(spark, root, BarArchive(spark, f"{root}/archive"), keep_decoded=True)
    checkpoint = f"{root}/_checkpoint"
    first = [_page(1, 1, 0, [0, 60000], 10.0), _page(2, 1, 1, [120000], 11.0)]
    spark.createDataFrame(first, PAGES_SCHEMA).coalesce(1).write.parquet(f"{landing}/f0")
    job.run(page_stream(spark, f"{landing}/*", max_files_per_trigger=1), checkpoint)
    # a micro-batch replayed after a crash rewrites its own epoch, not a second copy
    job.apply(spark.createDataFrame(first, PAGES_SCHEMA), 0)
    spark.createDataFrame([_page(3, 2, 2, [0], 12.0)], PAGES_SCHEMA).coalesce(1).write.parquet(f"{landing}/f1")
    job.run(page_stream(spark, f"{landing}/*", max_files_per_trigger=1), checkpoint)
    schema = "page_id long, position int, symbol string, interval string, open_time long"
    rows = [(r["page_id"], r["position"]) for r in
            versions.read_all_epochs(spark, job.decoded_root, schema).select("page_id", "position").collect()]
    assert sorted(rows) == [(1, 0), (1, 1), (2, 0), (3, 0)]
