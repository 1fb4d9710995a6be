"""Per-series views of stored bars: order, latest bar, partition summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.time import DAY_MS, epoch_ms_to_ts, floor_to, interval_width, utc_date, utc_year
from barkeep.schema import BAR_COLUMNS, MEASURES, SERIES

# Series are cut into UTC-day chunks wherever a computation would otherwise
# put a whole series in one task: a chunk holds at most a day of bars, so a
# market with a large share of the rows still spreads over many tasks.
CHUNK_MS = DAY_MS


def with_sequence(bars: DataFrame, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Add ``seq``, the 1-based rank of open_time within its series.

    Ranks are computed per day chunk and offset by the number of keys in the
    series' earlier chunks (a running sum over one row per chunk), instead of
    one window over the whole series.
    """
    chunked = bars.withColumn("_chunk", floor_to("open_time", chunk_ms))
    counts = chunked.groupBy(*SERIES, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*SERIES).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    in_chunk = Window.partitionBy(*SERIES, "_chunk").orderBy("open_time")
    return (chunked.join(offsets, [*SERIES, "_chunk"])
            .withColumn("seq", (F.col("_offset") + F.row_number().over(in_chunk)).cast("long"))
            .drop("_chunk", "_offset"))


def latest_bars(bars: DataFrame) -> DataFrame:
    """The bar with the greatest open_time of every series, whatever its measures."""
    value = F.struct(*[F.col(c) for c in BAR_COLUMNS])
    return (bars.groupBy(*SERIES).agg(F.max_by(value, F.col("open_time")).alias("_b"))
            .select(*[F.col(f"_b.{c}").alias(c) for c in BAR_COLUMNS]))


def partition_stats(candles: DataFrame) -> DataFrame:
    """Rows, distinct keys, time extent and rows with a missing measure per
    (symbol, interval, UTC year); stored copies are counted."""
    missing = F.lit(False)
    for m in MEASURES:
        missing = missing | F.col(m).isNull() | F.isnan(F.col(m))
    return (candles.withColumn("year", utc_year("open_time"))
            .groupBy(*SERIES, "year")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("open_time").alias("distinct_keys"),
                 F.min("open_time").alias("first_open_time"),
                 F.max("open_time").alias("last_open_time"),
                 F.sum(F.when(missing, 1).otherwise(0)).cast("long").alias("null_measure_rows")))


def time_columns(bars: DataFrame) -> DataFrame:
    """UTC instants, date and year of every bar; independent of the session zone."""
    return bars.select(*SERIES, "open_time",
                       epoch_ms_to_ts("open_time").alias("open_ts"),
                       epoch_ms_to_ts("close_time").alias("close_ts"),
                       utc_date("open_time").alias("day"),
                       utc_year("open_time").alias("year"))


def interval_labels(bars: DataFrame, targets: DataFrame) -> DataFrame:
    """Every interval label in use with its fixed width (NULL for calendar labels)."""
    labels = bars.select(F.col("interval").alias("label")).unionByName(targets.select("label")).distinct()
    width = interval_width(F.col("label")).cast("long")
    return labels.select("label", width.alias("width_ms"), width.isNotNull().alias("fixed_width"))


def in_time_range(bars: DataFrame, lower_ms: int, upper_ms: int) -> DataFrame:
    """Bars with lower <= open_time <= upper (both inclusive)."""
    return bars.where(F.col("open_time").between(F.lit(lower_ms), F.lit(upper_ms)))


def tracked_only(bars: DataFrame, markets: DataFrame) -> DataFrame:
    """Bars of markets with tracked true; a left-semi join on the symbol."""
    tracked = markets.where(F.col("tracked")).select("symbol")
    return bars.join(tracked, "symbol", "left_semi")


def in_years(bars: DataFrame, years) -> DataFrame:
    """Bars of the given UTC years; their outer bounds reach the scan as a filter on open_time."""
    years = sorted(int(y) for y in years)
    if not years:
        return bars.where(F.lit(False))
    first, after = (int(dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000) for y in (years[0], years[-1] + 1))
    return bars.where((F.col("open_time") >= first) & (F.col("open_time") < after) & utc_year("open_time").isin(years))
