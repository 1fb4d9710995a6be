"""Checks over a whole archive: unusual volumes, digests to compare copies, ages of revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.time import DAY_MS, bucket_start
from barkeep.schema import BAR_COLUMNS, MEASURES, SERIES

HOUR_MS = 3_600_000
_HALF = 0xFFFFFFFF


def volume_spikes(bars: DataFrame, times: float) -> DataFrame:
    """Bars whose volume is more than ``times`` the usual one of the same series and hour of day.

    Usual is the lower median of the volumes above 0. It is exact: the aggregate keeps a count per
    distinct volume, merges these before and after the shuffle, and sees at most 60 bars of one-minute
    data per day in a group.
    """
    hourly = bars.withColumn("hour", F.floor(F.pmod("open_time", F.lit(DAY_MS)) / HOUR_MS))
    usual = (hourly.where("volume > 0").groupBy(*SERIES, "hour")
             .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY volume)").alias("usual_volume")))
    return (hourly.join(usual, [*SERIES, "hour"]).where(F.col("volume") > times * F.col("usual_volume"))
            .select(*SERIES, "open_time", "volume", "usual_volume"))


def series_digests(bars: DataFrame) -> DataFrame:
    """Number and digest of each series' bars by UTC day, month and year.

    A bar's digest is two 64-bit hashes of its columns and of which ones are null. A period's digest
    adds up those of its bars in 32-bit halves, so that it depends on neither order nor files,
    and days add up to months and years.
    """
    # Adding zero turns -0.0 into 0.0.
    values = [F.col(name) + 0.0 if name in MEASURES else F.col(name) for name in BAR_COLUMNS]
    nulls = F.concat(*[F.col(name).isNull().cast("int").cast("string") for name in BAR_COLUMNS])
    hashes = [F.xxhash64(F.lit(salt), nulls, *values) for salt in ("first", "second")]
    halves: list[Column] = [half for h in hashes for half in (h.bitwiseAND(_HALF), F.shiftrightunsigned(h, 32))]
    names = [f"_{place}" for place in range(len(halves))]
    days = (bars.select(*SERIES, bucket_start("1d").alias("open_time"), *[half.alias(name) for name, half in zip(names, halves)])
            .groupBy(*SERIES, "open_time").agg(F.count("*").alias("bars"), *[F.sum(name).alias(name) for name in names]))
    periods = F.explode(F.array(*[F.struct(F.lit(period).alias("period"), bucket_start(label).alias("period_start"))
                                  for period, label in (("day", "1d"), ("month", "1mo"), ("year", "1yr"))]))
    return (days.withColumn("p", periods).groupBy(*SERIES, "p.period", "p.period_start")
            .agg(F.sum("bars").alias("bars"), F.concat_ws("-", *[F.hex(F.sum(name)) for name in names]).alias("digest")))


def revision_ages(history: DataFrame) -> DataFrame:
    """How old bars are, in whole days, when their values change; ``history`` as :func:`~barkeep.operators.history.bar_history` gives it.

    The running share is taken over one row per age.
    """
    age = F.floor((F.unix_millis("valid_from") - F.col("open_time")) / DAY_MS)
    ages = (history.where("version > 1").groupBy(age.alias("age_days"))
            .agg(F.count("*").alias("revisions"), F.count_distinct("symbol").alias("markets")))
    everything = Window.partitionBy(F.lit(0))
    up_to = everything.orderBy("age_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ages.withColumn("share_within", F.sum("revisions").over(up_to) / F.sum("revisions").over(everything))


def research_panel(hourly: DataFrame) -> DataFrame:
    """Every market on a common hourly clock: what was known of its last day at each full hour.

    A bar is known once its hour is over, and counts at the 24 full hours from then on. Nothing at a time
    depends on bars that open at or after it.
    """
    newest = hourly.agg((F.max("open_time") + HOUR_MS).alias("newest"))  # one row
    later = F.explode(F.sequence(F.col("open_time") + HOUR_MS, F.col("open_time") + DAY_MS, F.lit(HOUR_MS)))
    known = (hourly.select("symbol", "open_time", "close", "quote_asset_volume", later.alias("as_of"))
             .join(F.broadcast(newest), F.col("as_of") <= F.col("newest"))
             .groupBy("symbol", "as_of").agg(F.max_by("close", "open_time").alias("close"), F.max("open_time").alias("last"),
                                             F.sum("quote_asset_volume").alias("quote_volume_24h")))
    before = known.select("symbol", (F.col("as_of") + DAY_MS).alias("as_of"), F.when(F.col("close") != 0, F.col("close")).alias("_before"))
    return (known.join(before, ["symbol", "as_of"], "left")
            .select("symbol", "as_of", "close", ((F.col("as_of") - F.col("last")) / HOUR_MS - 1).cast("long").alias("hours_old"),
                    (F.col("close") / F.col("_before") - 1).alias("return_24h"), "quote_volume_24h"))
