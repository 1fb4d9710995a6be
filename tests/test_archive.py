"""The partitioned archive: writes, reads, upserts and stored-bar views."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from barkeep.plans import archive as jobs
from barkeep.schema import BAR_SCHEMA
from barkeep.session import new_work_dir
from barkeep.sources.archive import GROUPS, BarArchive
from barkeep.sources.files import publish_lines
from tests.helpers import assert_same_rows, data_dir, duckdb_result

KEY = ["symbol", "interval", "open_time"]


def _bar(symbol, interval, t, close, **kw):
    return (symbol, interval, t, 1.0, 2.0, 0.5, close, kw.get("volume", 1.0), t + 59999, 1.0, 3, 0.5, 0.5)


def _files(root):
    out = {}
    for dirpath, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(dirpath, n)
                with open(p, "rb") as fh:
                    out[os.path.relpath(p, root)] = fh.read()
    return out


def test_daily_interval_reads_back_as_text(spark):
    archive = BarArchive(spark, new_work_dir(spark, "test-1d"))
    archive.write_new(spark.createDataFrame([_bar("A", "1d", 86400000, 1.0)], BAR_SCHEMA))
    row = archive.read().first()
    assert row["interval"] == "1d" and row["year"] == 1970


def test_missing_archive_reads_empty_with_schema(spark):
    archive = BarArchive(spark, new_work_dir(spark, "test-missing"))
    df = archive.read(years=[2024])
    assert df.count() == 0 and "open_time" in df.columns and dict(df.dtypes)["interval"] == "string"


def test_upsert_replaces_whole_rows_and_leaves_other_partitions(spark):
    root = new_work_dir(spark, "test-upsert")
    archive = BarArchive(spark, root)
    year_2023 = 1672531200000
    year_2024 = 1704067200000
    archive.write_new(spark.createDataFrame(
        [_bar("A", "1m", year_2023, 1.0), _bar("A", "1m", year_2024, 1.0), _bar("B", "1m", year_2024, 1.0)],
        BAR_SCHEMA))
    before = _files(root)
    incoming = spark.createDataFrame(
        [_bar("A", "1m", year_2024, 9.0), _bar("A", "1m", year_2024 + 60000, 5.0)], BAR_SCHEMA)
    # a NULL measure in the incoming row replaces the stored value
    incoming = incoming.withColumn("volume", F.when(F.col("open_time") == year_2024, None).otherwise(F.col("volume")))
    stats = archive.upsert(incoming, with_stats=True).collect()
    assert [(r["year"], r["rows_submitted"], r["rows_replaced"], r["rows_after"]) for r in stats] == [(2024, 2, 1, 2)]
    after = _files(root)
    untouched = [k for k in before if "symbol=A/interval=1m/year=2024" not in k]
    assert untouched and all(after[k] == before[k] for k in untouched)
    got = {r["open_time"]: r for r in archive.read(symbols=["A"], years=[2024]).collect()}
    assert got[year_2024]["close"] == 9.0 and got[year_2024]["volume"] is None
    # replaying the batch changes nothing
    snapshot = sorted(archive.read().collect())
    archive.upsert(incoming)
    assert sorted(archive.read().collect()) == snapshot


def _landed(spark, t, close, run):
    rows = spark.createDataFrame([_bar("A", "1m", t, close)], BAR_SCHEMA)
    return rows.selectExpr("*", f"{run}L AS batch_seq", "timestamp_seconds(0) AS landed_at", "1L AS page_id", "0 AS position")


def test_late_pages_change_nothing_and_plain_loads_replace(spark):
    archive = BarArchive(spark, new_work_dir(spark, "test-versions"))

    def close():
        return archive.read().first()["close"]

    archive.write_new(spark.createDataFrame([_bar("A", "1m", 0, 1.0)], BAR_SCHEMA))
    for run, value, expected in [(2, 20.0, 20.0), (1, 40.0, 20.0), (3, 30.0, 30.0)]:
        archive.upsert(_landed(spark, 0, value, run))
        assert close() == expected
    archive.upsert(spark.createDataFrame([_bar("A", "1m", 0, 5.0)], BAR_SCHEMA))
    assert close() == 5.0


def test_the_last_bar_of_a_partition_can_be_removed(spark):
    archive = BarArchive(spark, new_work_dir(spark, "test-removal"))
    archive.write_new(spark.createDataFrame([_bar("A", "1yr", 0, 1.0), _bar("A", "1h", 0, 1.0)], BAR_SCHEMA))
    gone = archive.read().where("interval = '1yr'").select(*KEY)
    archive.upsert(spark.createDataFrame([], BAR_SCHEMA), removals=gone)
    assert [r["interval"] for r in archive.read().collect()] == ["1h"]
    stats = archive.upsert(spark.createDataFrame([_bar("A", "1yr", 0, 2.0)], BAR_SCHEMA), with_stats=True).first()
    assert (stats["rows_replaced"], stats["rows_new"], stats["rows_after"]) == (0, 1, 1)
    assert archive.read(intervals=["1yr"]).first()["close"] == 2.0


@pytest.mark.parametrize("stop", ["while writing", "before publishing", "before renaming the list"])
def test_a_stopped_write_changes_nothing_and_can_be_repeated(spark, monkeypatch, stop):
    archive = BarArchive(spark, new_work_dir(spark, "test-stop"))
    archive.write_new(spark.createDataFrame([_bar("A", "1m", 0, 1.0), _bar("A", "1yr", 0, 1.0), _bar("B", "1yr", 0, 1.0)], BAR_SCHEMA))
    before = sorted(archive.read().collect())
    batch = spark.createDataFrame([_bar("A", "1m", 60000, 2.0), _bar("A", "1yr", 0, 3.0)], BAR_SCHEMA)

    def interrupted(*args):
        if stop == "before renaming the list":
            publish_lines(args[0], args[1], f"{args[2]}.unfinished")
        raise InterruptedError

    with monkeypatch.context() as patch:
        if stop != "while writing":
            patch.setattr("barkeep.sources.archive.publish_lines", interrupted)
        broken = F.when(F.col("interval") == "1yr", F.raise_error("stopped").cast("double")).otherwise(F.col("close"))
        with pytest.raises(Exception):
            archive.replace_partitions(batch.withColumn("close", broken)) if stop == "while writing" else archive.upsert(batch)
    assert sorted(archive.read().collect()) == before
    archive.upsert(batch)
    assert sorted((r["symbol"], r["interval"], r["open_time"], r["close"]) for r in archive.read().collect()) == [
        ("A", "1m", 0, 1.0), ("A", "1m", 60000, 2.0), ("A", "1yr", 0, 3.0), ("B", "1yr", 0, 1.0)]
    assert archive.unused_folders()


def test_long_bars_share_files_whatever_the_number_of_markets(spark):
    root = new_work_dir(spark, "test-shared")
    archive = BarArchive(spark, root)
    year = 31_536_000_000
    archive.write_new(spark.createDataFrame([_bar(f"M{m}", "1yr", year * y + year // 2, 1.0) for m in range(60) for y in range(5)], BAR_SCHEMA))
    assert len(_files(root)) <= GROUPS
    assert archive.read(symbols=["M7"], intervals=["1yr"], years=[1972]).count() == 1
    assert archive.read(intervals=["1yr"]).select("symbol", "year").distinct().count() == 300


def test_refresh_reads_the_minutes_of_touched_days_only(spark):
    from barkeep.operators.refresh import refresh_archive
    from barkeep.plans.workspace import with_rollups
    archive, day = BarArchive(spark, new_work_dir(spark, "test-days")), 86_400_000
    archive.write_new(with_rollups(spark.createDataFrame([_bar("A", "1m", day * d, 1.0) for d in range(4, 8)], BAR_SCHEMA), ["1h", "1w"]))
    # The bar of another day of that week changes without a refresh; a refresh that read it would count its volume.
    archive.upsert(spark.createDataFrame([_bar("A", "1m", day * 5, 1.0, volume=100.0)], BAR_SCHEMA))
    batch = spark.createDataFrame([_bar("A", "1m", day * 6, 9.0, volume=2.0)], BAR_SCHEMA)
    archive.upsert(batch)
    found = {(r["interval"], r["open_time"]): r["volume"] for r in refresh_archive(archive, batch, ["1h", "1w"]).collect()}
    assert found == {("1h", day * 6): 2.0, ("1w", day * 4): 5.0}


def test_refresh_opens_only_the_years_of_the_batch(spark):
    from barkeep.operators.refresh import refresh_buckets
    archive = BarArchive(spark, new_work_dir(spark, "test-pruning"))
    years = [31_536_000_000 * n for n in range(10)]
    archive.write_new(spark.createDataFrame([_bar("A", "1m", t, 1.0) for t in years], BAR_SCHEMA))
    batch = spark.createDataFrame([_bar("A", "1m", years[5], 1.0)], BAR_SCHEMA)
    fresh = refresh_buckets(archive.read(intervals=["1m"]), batch, ["1h", "1yr"])
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    filters = next(line for line in plan.splitlines() if "PartitionFilters" in line and "removed" in line)
    assert "year" in filters.split("PartitionFilters")[1].split("]")[0]
    assert fresh.count() == 2


def test_files_are_sorted_by_time(spark):
    root = new_work_dir(spark, "test-sorted")
    archive = BarArchive(spark, root)
    rows = [_bar("A", "1m", 60000 * i, 1.0) for i in reversed(range(50))]
    archive.write_new(spark.createDataFrame(rows, BAR_SCHEMA).repartition(4))
    files = [f for f in _files(root)]
    assert len(files) == 1
    times = [r["open_time"] for r in spark.read.parquet(os.path.join(root, files[0])).collect()]
    assert times == sorted(times)


def test_order_bars_seq_spans_day_chunks(spark):
    rows = [_bar("A", "1m", 86_340_000 + 60000 * i, 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, BAR_SCHEMA)
    from barkeep.operators.series import with_sequence
    out = with_sequence(df).orderBy("open_time").collect()
    assert [r["seq"] for r in out] == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", [
    (jobs.write_partitioned, jobs.WRITE_PARTITIONED_SQL, KEY),
    (jobs.scan_years, jobs.SCAN_YEARS_SQL, KEY),
    (jobs.scan_open_times, jobs.SCAN_OPEN_TIMES_SQL, None),
    (jobs.filter_time_range, jobs.FILTER_TIME_RANGE_SQL, None),
    (jobs.order_bars, jobs.ORDER_BARS_SQL, KEY),
    (jobs.select_universe, jobs.SELECT_UNIVERSE_SQL, None),
    (jobs.latest_bars_job, jobs.LATEST_BARS_SQL, ["symbol", "interval"]),
    (jobs.archive_partition_stats, jobs.ARCHIVE_PARTITION_STATS_SQL, ["symbol", "interval", "year"]),
    (jobs.time_columns_job, jobs.TIME_COLUMNS_SQL, KEY),
    (jobs.interval_width_job, jobs.INTERVAL_WIDTH_SQL, ["label"]),
    (jobs.upsert_archive, jobs.UPSERT_ARCHIVE_SQL, ["symbol", "interval", "year"]),
    (jobs.ingest_landed_pages, jobs.INGEST_LANDED_PAGES_SQL, KEY),
])
def test_jobs_match_reference_sql(spark, folder, job, sql, key):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duckdb_result(sql, d), key=key)


def test_time_columns_round_trip_in_any_session_zone(spark):
    from barkeep.functions.time import ts_to_epoch_ms
    from barkeep.operators.series import time_columns
    rows = [_bar("A", "1m", t, 1.0) for t in (-60000, 0, 1704067140000, 1709251140000)]
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        out = time_columns(spark.createDataFrame(rows, BAR_SCHEMA)).select(
            "open_time", ts_to_epoch_ms("open_ts").alias("back"), F.col("day").cast("string").alias("day"),
            "year").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert all(r["back"] == r["open_time"] for r in out)
    days = {r["open_time"]: (r["day"], r["year"]) for r in out}
    assert days[-60000] == ("1969-12-31", 1969) and days[1704067140000] == ("2023-12-31", 2023)
