"""What a landed batch touches: extents, years, derived buckets and base rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.functions.time import utc_year
from barkeep.operators.resample import check_targets, with_buckets
from barkeep.schema import BAR_COLUMNS, SERIES


def batch_extent(decoded: DataFrame) -> DataFrame:
    """Oldest key, newest key and row count per series; repeats are counted."""
    return decoded.groupBy(*SERIES).agg(
        F.min("open_time").alias("oldest_open_time"),
        F.max("open_time").alias("newest_open_time"),
        F.count(F.lit(1)).alias("rows"))


def touched_years(decoded: DataFrame) -> DataFrame:
    """Distinct (symbol, interval, UTC year) of a batch."""
    return decoded.select(*SERIES, utc_year("open_time").alias("year")).distinct()


def touched_buckets(decoded: DataFrame, labels) -> DataFrame:
    """Distinct derived buckets (symbol, interval = label, open_time = start) of a batch."""
    labels = check_targets(labels)
    return (with_buckets(decoded.select("symbol", "open_time"), labels)
            .select("symbol", F.col("target").alias("interval"), F.col("bucket").alias("open_time"))
            .distinct())


def affected_years(decoded: DataFrame) -> DataFrame:
    """Touched years and one either side: a week can straddle a year edge."""
    return (touched_years(decoded)
            .select(*SERIES, F.explode(F.sequence(F.col("year") - 1, F.col("year") + 1)).alias("year"))
            .distinct())


def affected_base_rows(stored: DataFrame, decoded: DataFrame) -> DataFrame:
    """Stored bars of touched series in touched years and one either side.

    The years are collected (a few values, bounded by the calendar) and filter the
    rows first: on bars read from the archive with their ``year``, Spark then opens
    only those folders. A left-semi join on (symbol, interval, year) does the rest.
    """
    if "year" not in stored.columns:
        stored = stored.withColumn("year", utc_year("open_time"))
    near = affected_years(decoded)
    years = sorted(row["year"] for row in near.select("year").distinct().collect())
    return (stored.where(F.col("year").isin(years)).join(near, [*SERIES, "year"], "left_semi")
            .select(*BAR_COLUMNS))
