"""Spans of missing time: cut at UTC days, made disjoint and compared without listing minutes.

A span covers ``since`` (inclusive) to ``until`` (exclusive) of a series. Pieces within one day meet
by series and day, so a market with a long history spreads over many tasks, and however
long a span is, it has one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.time import DAY_MS, floor_to
from barkeep.schema import SERIES


def grid_times(low: Column, high: Column, step: Column) -> Column:
    """How many multiples of ``step`` lie in [low, high)."""
    def before(t: Column) -> Column:
        return t + F.pmod(-t, step)
    return F.greatest(F.lit(0), (before(high) - before(low)) / step).cast("long")


def by_day(spans: DataFrame) -> DataFrame:
    """Every span cut at UTC days; adds ``day`` (its start). Empty spans vanish."""
    days = F.sequence(floor_to("since", DAY_MS), floor_to(F.col("until") - 1, DAY_MS), F.lit(DAY_MS))
    others = [name for name in spans.columns if name not in ("since", "until")]
    return (spans.where("since < until").withColumn("day", F.explode(days))
            .select(*others, "day", F.greatest("since", "day").alias("since"), F.least("until", F.col("day") + DAY_MS).alias("until")))


def disjoint(spans: DataFrame) -> DataFrame:
    """The time that the spans of each series cover, as disjoint pieces (symbol, interval, day, since, until)."""
    day = [*SERIES, "day"]
    in_order = Window.partitionBy(*day).orderBy("since", "until")
    reached = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (by_day(spans.select(*SERIES, "since", "until")).distinct()
            .withColumn("new", F.coalesce(F.col("since") > reached, F.lit(True)).cast("int"))
            .withColumn("piece", F.sum("new").over(in_order)).groupBy(*day, "piece")
            .agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("piece"))


def known_spans(known_gaps: DataFrame) -> DataFrame:
    return known_gaps.select(*SERIES, F.col("gap_start_ms").alias("since"), F.col("gap_end_ms").alias("until"))
