"""Daily summaries of base bars: what a refresh and a search for holes need instead of the bars.

A summary holds the aggregate of a series' UTC day, as a bar that is kept even when a price is
missing, and the extent and number of the day's keys. Summaries of days combine into weeks,
months and years, because buckets of days are disjoint and in time order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.functions.time import DAY_MS, floor_to, interval_width, required_width, utc_year
from barkeep.operators.gaps import chunk_profile, first_gap, known_times
from barkeep.operators.resample import base_only, bucket_aggregates, canonical_layout, with_buckets
from barkeep.operators.spans import disjoint, known_spans
from barkeep.schema import BAR_COLUMNS, BAR_KEY, SERIES
from barkeep.settings import BASE_INTERVAL
from barkeep.sources.archive import DAY_KEYS, DAYS, BarArchive


def key_aggregates(base_interval: str) -> list[Column]:
    """First and last key of a bucket, and how many lie on the interval's grid and off it; keys are unique."""
    off_grid = F.pmod("open_time", interval_width(F.lit(base_interval))) != 0
    return [column.alias(name) for name, column in zip(DAY_KEYS, (
        F.min("open_time"), F.max("open_time"), F.count_if(~off_grid), F.count_if(off_grid)))]


def as_summaries(buckets: DataFrame) -> DataFrame:
    """Day buckets with their keys in the archive's layout."""
    days = buckets.withColumn("target", F.lit(DAYS))
    return canonical_layout(days, DAY_KEYS)


def day_summaries(bars: DataFrame, base_interval: str = BASE_INTERVAL) -> DataFrame:
    """One row per symbol and UTC day with base bars."""
    return as_summaries(with_buckets(base_only(bars, base_interval), ["1d"]).groupBy("symbol", "bucket")
                        .agg(*bucket_aggregates(), *key_aggregates(base_interval)))


def ensure_days(archive: BarArchive, base_interval: str = BASE_INTERVAL) -> None:
    """Summarise an archive that was written without daily summaries."""
    if not archive.has_days():
        archive.replace_partitions(day_summaries(archive.read_bars(intervals=[base_interval]), base_interval))


def bars_of_days(archive: BarArchive, days: DataFrame, base_interval: str = BASE_INTERVAL) -> DataFrame:
    """Stored base bars of the given days (symbol, day).

    The first and last day of each year are collected, a few values bounded by the calendar:
    they choose the folders, and the parts of each time-sorted file that are read.
    """
    spans = days.groupBy(utc_year("day").alias("year")).agg(F.min("day").alias("first"), F.max("day").alias("last")).collect()
    bars = archive.read_bars(intervals=[base_interval], years=[span["year"] for span in spans]) if spans else (
        archive.read_bars(intervals=[]))
    within = reduce(Column.__or__, [F.col("open_time").between(span["first"], span["last"] + DAY_MS - 1) for span in spans], F.lit(False))
    wanted = days.select(F.col("symbol").alias("_symbol"), F.col("day").alias("_day"))
    return (bars.where(within).join(wanted, (F.col("symbol") == F.col("_symbol")) & (floor_to("open_time", DAY_MS) == F.col("_day")), "left_semi")
            .select(*BAR_COLUMNS))


_DAY = [*SERIES, "_chunk"]


def key_profile(days: DataFrame, base_interval: str = BASE_INTERVAL) -> DataFrame:
    """Daily summaries as a profile of keys (see :func:`barkeep.operators.gaps.chunk_profile`)."""
    step = F.col("_step")
    run = (F.col("last_key") - F.col("first_key")) / step + 1
    return (days.withColumns({"interval": F.lit(base_interval), "_step": required_width(F.lit(base_interval))})
            .select(*SERIES, F.col("open_time").alias("_chunk"), "_step", F.col("first_key").alias("_lo"), F.col("last_key").alias("_hi"),
                    ((F.col("other_keys") == 0) & (F.col("grid_keys") == run)).alias("_complete")))


def first_gap_by_days(archive: BarArchive, bounds: DataFrame, known_gaps: DataFrame | None = None,
                      base_interval: str = BASE_INTERVAL) -> DataFrame:
    """First missing time of each series in ``bounds``, as :func:`barkeep.operators.gaps.first_gap` finds it.

    Reads the daily summaries, and bars only of days that are incomplete or cut by a bound.
    With ``known_gaps``, times that the exchange itself lacks count as stored: a day that lies
    whole in such a gap is a complete one, and only the days at its ends are looked at by the minute.
    """
    limits = bounds.select(*SERIES, "lower", "upper")
    cut = (F.col("_lo") < F.col("lower")) | (F.col("_hi") > F.col("upper"))
    profile = (key_profile(archive.read_days(), base_interval).join(limits, list(SERIES))
               .where((F.col("_hi") >= F.col("lower")) & (F.col("_lo") <= F.col("upper"))).withColumn("_again", cut))
    minutes = None
    if known_gaps is not None:
        pieces = (disjoint(known_spans(known_gaps)).withColumnRenamed("day", "_chunk").join(limits, list(SERIES))
                  .withColumns({"since": F.greatest("since", "lower"), "until": F.least("until", F.col("upper") + 1),
                                "_step": required_width(F.col("interval"))})
                  .where("since < until").withColumn("_complete", F.col("until") - F.col("since") == DAY_MS).checkpoint(eager=True))
        minutes = known_times(pieces.where(~F.col("_complete"))).checkpoint(eager=True)
        in_gaps = pieces.select(*_DAY, "_step", F.col("since").alias("_lo"), (F.col("until") - F.col("_step")).alias("_hi"), "_complete",
                                (~F.col("_complete")).alias("_again"))
        profile = (profile.select(*in_gaps.columns).unionByName(in_gaps).groupBy(*_DAY, "_step")
                   .agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"), F.bool_or("_complete").alias("_complete"),
                        F.bool_or("_again").alias("_again")))
    profile = profile.select(*_DAY, "_step", "_lo", "_hi", "_complete", "_again").checkpoint(eager=True)
    again = profile.where("_again")
    looked_at = profile.where(F.col("_again") | ~F.col("_complete")).select("symbol", F.col("_chunk").alias("day"))
    keys = bars_of_days(archive, looked_at, base_interval).select(*BAR_KEY)
    if minutes is not None:
        keys = keys.unionByName(minutes)
    keys = keys.join(limits, list(SERIES)).where(F.col("open_time").between(F.col("lower"), F.col("upper"))).select(*BAR_KEY).checkpoint(eager=True)
    anew = chunk_profile(keys).join(again.select(*_DAY), _DAY, "left_semi")
    columns = [*_DAY, "_step", "_lo", "_hi", "_complete"]
    return first_gap(keys, bounds, profile.where(~F.col("_again")).select(*columns).unionByName(anew.select(*columns)))
