"""Requested load ranges sliced out of a bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.time import DAY_MS
from barkeep.schema import BAR_COLUMNS, SERIES


# Ranges and bars meet by series and month-long slot of time.
SLOT_MS = 30 * DAY_MS


def slice_ranges(bars: DataFrame, ranges: DataFrame) -> DataFrame:
    """For each range, the ``page_limit`` earliest bars of its series in bounds.

    Bounds are inclusive; a NULL ``end_ms`` is open-ended. ``bars`` may hold exact
    copies. A range is listed once for every slot of time it overlaps, and bars join on
    series and slot, so a bar meets only the ranges around its time, however many its
    series has. Copies are collapsed after that, among the rows that a range asks for.
    The rank filter is first applied with the largest page limit as a constant, which
    lets Spark keep only that many rows per range in each partition before the shuffle.
    """
    extent = bars.agg(F.min("open_time").alias("first"), F.max("open_time").alias("last")).first()
    limit = ranges.agg(F.max("page_limit")).first()[0] or 0
    low = F.greatest("start_ms", F.lit(extent["first"] or 0))
    high = F.least(F.coalesce("end_ms", F.lit(extent["last"] or 0)), F.lit(extent["last"] or 0))
    slots = F.sequence(F.floor(low / SLOT_MS), F.floor(high / SLOT_MS))
    asked = (ranges.select("range_id", *SERIES, "start_ms", "end_ms", "page_limit").where(low <= high)
             .withColumn("slot", F.explode(slots)))
    inside = (bars.select(*BAR_COLUMNS, F.floor(F.col("open_time") / SLOT_MS).alias("slot")).join(asked, [*SERIES, "slot"])
              .where((F.col("open_time") >= F.col("start_ms"))
                     & (F.col("end_ms").isNull() | (F.col("open_time") <= F.col("end_ms"))))
              .dropDuplicates(["range_id", "open_time"]))
    ranked = inside.withColumn("rank", F.row_number().over(Window.partitionBy("range_id").orderBy("open_time")))
    return (ranked.where(F.col("rank") <= F.lit(limit))
            .where(F.col("rank") <= F.col("page_limit"))
            .select("range_id", F.col("rank").cast("int"), *BAR_COLUMNS))


def first_rows_per_series(bars: DataFrame, starts: DataFrame, page_rows: int) -> DataFrame:
    """The ``page_rows`` earliest bars of each series with open_time >= start_ms.

    The rank limit is a constant, so Spark trims each series to that many
    rows per partition before the window's shuffle.
    """
    joined = bars.join(starts.select(*SERIES, "start_ms"), list(SERIES)).where(
        F.col("open_time") >= F.col("start_ms"))
    w = Window.partitionBy(*SERIES).orderBy("open_time")
    return (joined.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= F.lit(page_rows)).drop("_rank", "start_ms"))
