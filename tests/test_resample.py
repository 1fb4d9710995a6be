"""Derived bars: worked examples, bucket edges and the reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barkeep.functions.time import bucket_start
from barkeep.operators.resample import check_targets, incomplete_buckets, resample
from barkeep.plans import bars
from barkeep.schema import BAR_SCHEMA
from tests.helpers import assert_same_rows, data_dir, duckdb_result

KEY = ["symbol", "interval", "open_time"]


def _bar(symbol, t, o, h, lo, c, v=1.0, trades=2, quote=10.0, tb=0.5, tq=5.0):
    return (symbol, "1m", t, o, h, lo, c, v, t + 59999, quote, trades, tb, tq)


def test_ten_minutes_with_holes_worked_by_hand(spark):
    minute = 60_000
    rows = [_bar("A", 20 * minute, 7.0, 9.0, 6.0, 8.0, v=2.0, trades=5, quote=16.0, tb=1.0, tq=8.0),
            _bar("A", 22 * minute, 8.0, 8.5, 3.0, 4.0, v=3.0, trades=1, quote=15.0, tb=0.0, tq=0.0),
            _bar("A", 29 * minute, 4.0, 5.0, 4.0, 4.5, v=0.5, trades=4, quote=2.25, tb=0.25, tq=1.125),
            _bar("A", 30 * minute, 99.0, 99.0, 99.0, 99.0)]
    first, second = resample(spark.createDataFrame(rows, BAR_SCHEMA), "10m").orderBy("open_time").collect()
    assert tuple(first) == ("A", "10m", 20 * minute, 7.0, 9.0, 3.0, 4.5, 5.5, 30 * minute - 1, 33.25, 10, 1.25, 9.125)
    assert (second["open_time"], second["close"]) == (30 * minute, 99.0)


@pytest.mark.parametrize("t,week,month,year", [
    (0, -259200000, 0, 0),
    (1704067140000, 1703462400000, 1701388800000, 1672531200000),
    (1704067200000, 1704067200000, 1704067200000, 1704067200000),
    (1709251140000, 1708905600000, 1706745600000, 1704067200000),
    (1735689600000, 1735516800000, 1735689600000, 1735689600000),
])
def test_calendar_bucket_starts(spark, t, week, month, year):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(F.lit(t).alias("open_time")).select(
            bucket_start("1w").alias("w"), bucket_start("1mo").alias("m"),
            bucket_start("1yr").alias("y")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row["w"], row["m"], row["y"]) == (week, month, year)


def test_null_open_uses_next_open_and_all_null_close_drops(spark):
    rows = [
        _bar("A", 0, None, 5.0, 1.0, 2.0, v=None),
        _bar("A", 60000, 3.0, 4.0, 1.0, 2.5, v=None),
        # a bucket whose every close is missing yields no bar
        _bar("B", 0, 1.0, 1.0, 1.0, None),
    ]
    out = {r["symbol"]: r for r in resample(spark.createDataFrame(rows, BAR_SCHEMA), "5m").collect()}
    assert set(out) == {"A"}
    assert out["A"]["open"] == 3.0 and out["A"]["high"] == 5.0 and out["A"]["close"] == 2.5
    assert out["A"]["volume"] == 0.0
    missing = incomplete_buckets(spark.createDataFrame(rows, BAR_SCHEMA), "5m").collect()
    assert [(r["symbol"], r["missing"], r["bars"]) for r in missing] == [("B", ["close"], 1)]


def test_input_order_does_not_matter(spark):
    rows = [_bar("A", 60000 * i, float(i), i + 1.0, i - 1.0, i + 0.5) for i in range(30)]
    a = resample(spark.createDataFrame(rows, BAR_SCHEMA), ["5m", "1h"]).orderBy(KEY).collect()
    b = resample(spark.createDataFrame(list(reversed(rows)), BAR_SCHEMA).repartition(5),
                 ["5m", "1h"]).orderBy(KEY).collect()
    assert a == b


def test_unknown_label_is_rejected():
    with pytest.raises(ValueError, match="'1M'"):
        check_targets(["1h", "1M"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (bars.resample_5m, bars.RESAMPLE_5M_SQL),
    (bars.resample_1h, bars.RESAMPLE_1H_SQL),
    (bars.resample_intraday, bars.RESAMPLE_INTRADAY_SQL),
    (bars.resample_weekly, bars.RESAMPLE_WEEKLY_SQL),
    (bars.resample_all, bars.RESAMPLE_ALL_SQL),
    (bars.canonical_derived_layout, bars.CANONICAL_LAYOUT_SQL),
    (bars.drop_incomplete_bars, bars.DROP_INCOMPLETE_BARS_SQL),
])
def test_jobs_match_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duckdb_result(sql, d), key=KEY)


def _bucket_counts(first_key, minutes):
    """Distinct buckets of every width, from Python's calendar."""
    start = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=first_key)
    times = [start + dt.timedelta(minutes=n) for n in range(minutes)]
    epoch_minutes = range(first_key // 60000, first_key // 60000 + minutes)
    fixed = [len({m // width for m in epoch_minutes}) for width in (5, 10, 30, 60, 1440)]
    return [*fixed, len({t.isocalendar()[:2] for t in times}), len({(t.year, t.month) for t in times}),
            len({t.year for t in times})]


# The minute before the year 2000, a leap day at noon, a Monday's first minute and a Sunday's last.
@pytest.mark.parametrize("first_key", [946684740000, 1078056000000, 1230768000000 + 4 * 86400000, 1262563140000])
def test_bucket_counts_of_a_dense_minute_grid(spark, first_key, minutes=25000):
    labels = ["5m", "10m", "30m", "1h", "1d", "1w", "1mo", "1yr"]
    counts = _bucket_counts(first_key, minutes)
    grid = spark.range(minutes).select(
        F.lit("A").alias("symbol"), F.lit("1m").alias("interval"),
        (F.lit(first_key) + F.col("id") * 60000).alias("open_time"),
        *[F.lit(1.0).alias(c) for c in ("open", "high", "low", "close", "volume")],
        (F.lit(first_key) + F.col("id") * 60000 + 59999).alias("close_time"),
        F.lit(1.0).alias("quote_asset_volume"), F.lit(1).cast("long").alias("number_of_trades"),
        F.lit(1.0).alias("taker_buy_base_asset_volume"), F.lit(1.0).alias("taker_buy_quote_asset_volume"))
    got = {r["interval"]: r["count"] for r in resample(grid, labels).groupBy("interval").count().collect()}
    assert [got[label] for label in labels] == counts
    # volume is conserved when every bar is complete
    total = resample(grid, ["1w"]).agg(F.sum("volume")).first()[0]
    assert total == minutes


def test_no_targets_gives_no_bars(spark):
    rows = [_bar("A", 0, 1.0, 2.0, 0.5, 1.5)]
    assert resample(spark.createDataFrame(rows, BAR_SCHEMA), []).count() == 0
