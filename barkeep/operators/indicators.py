"""Trend, momentum and volatility indicators of every series.

All of them are averages that forget: each bar keeps a fixed share of the value before it
and adds a weighted new one. Followed bar by bar, a series would need one task for all its
history. Here it is cut into slots of at most ``slot_bars`` bars. Within a slot such an
average is a running sum of values scaled up by their age; across slots only the value at
each slot's end is carried on, from a table with one row per slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.time import DAY_MS, interval_width
from barkeep.schema import SERIES

EMA_BARS = 20
WILDER_BARS = 14
# Scaling by age stays far below the largest double for this many bars.
SLOT_BARS = 1024
SHORTEST_MONTH_MS = 28 * DAY_MS

# The share of its last value that each average keeps from bar to bar.
KEPT = {"ema": 1 - 2 / (EMA_BARS + 1), "gain": 1 - 1 / WILDER_BARS, "loss": 1 - 1 / WILDER_BARS, "range": 1 - 1 / WILDER_BARS}


def _weighted_values() -> dict[str, Column]:
    """What the n-th bar adds to each average, from its close, high, low and the close before.

    The first close starts the moving average. The other averages start as the plain mean of
    their first values, so these are weighted to count the same once the last of them is in.
    """
    n, close, before = F.col("n"), F.col("close"), F.col("before")
    kept, started = KEPT["gain"], WILDER_BARS + 1
    weight = F.when(n < started, F.pow(F.lit(kept), n - started)).otherwise(1.0) / WILDER_BARS
    moved = {"gain": F.greatest(close - before, F.lit(0.0)), "loss": F.greatest(before - close, F.lit(0.0)),
             "range": F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - before), F.abs(F.col("low") - before))}
    return {"ema": F.when(n == 1, close).otherwise(close * (1 - KEPT["ema"])),
            **{name: F.when(n == 1, 0.0).otherwise(value * weight) for name, value in moved.items()}}


def trading_indicators(bars: DataFrame, slot_bars: int = SLOT_BARS) -> DataFrame:
    """ema_20, rsi_14 and atr_14 of every bar; the last two are null for a series' first 14 bars.

    ``bars`` holds one bar per bucket, with all prices. Buckets without a bar are skipped.
    """
    width = F.coalesce(interval_width("interval"), F.lit(SHORTEST_MONTH_MS)) * slot_bars
    keys = [*SERIES, "slot"]
    slotted = bars.select(*SERIES, "open_time", "high", "low", "close",
                          (F.col("open_time") - F.pmod("open_time", width)).alias("slot"))
    by_slot = Window.partitionBy(*SERIES).orderBy("slot")
    earlier = (slotted.groupBy(*keys).agg(F.count("*").alias("size"), F.max_by("close", "open_time").alias("last_close"))
               .select(*keys, F.lag("last_close").over(by_slot).alias("close_before"),
                       (F.sum("size").over(by_slot) - F.col("size")).alias("bars_before")))
    in_slot = Window.partitionBy(*keys).orderBy("open_time")
    numbered = (slotted.join(earlier, keys).withColumn("place", F.row_number().over(in_slot))
                .withColumn("n", F.col("bars_before") + F.col("place"))
                .withColumn("before", F.coalesce(F.lag("close").over(in_slot), "close_before")))
    scaled = numbered.select(*keys, "open_time", "n", "place", *[
        (value * F.pow(F.lit(KEPT[name]), -F.col("place"))).alias(name) for name, value in _weighted_values().items()])

    # Each slot turns the value v before it into kept * v + added; these are followed through the series.
    steps = F.array(*[F.struct(F.pow(F.lit(kept), F.max("place")).alias("kept"),
                               (F.pow(F.lit(kept), F.max("place")) * F.sum(name)).alias("added")) for name, kept in KEPT.items()])
    slots = scaled.groupBy(*keys).agg(steps.alias("steps")).groupBy(*SERIES).agg(
        F.sort_array(F.collect_list(F.struct("slot", "steps"))).alias("slots"))
    start = F.array(F.array(*[F.lit(0.0) for _ in KEPT]))
    followed = F.aggregate("slots", start, lambda values, slot: F.array_append(values, F.zip_with(
        F.element_at(values, -1), slot["steps"], lambda value, step: step["kept"] * value + step["added"])))
    carried = (slots.select(*SERIES, F.col("slots.slot").alias("slot"), followed.alias("carried"))
               .select(*SERIES, F.posexplode("slot").alias("at", "slot"), "carried")
               .select(*keys, F.get("carried", F.col("at")).alias("carried")))

    values = {name: F.pow(F.lit(kept), F.col("place")) * (F.get("carried", F.lit(i)) + F.sum(name).over(in_slot))
              for i, (name, kept) in enumerate(KEPT.items())}
    averages = scaled.join(carried, keys).select(*SERIES, "open_time", "n", *[value.alias(name) for name, value in values.items()])
    started = F.col("n") > WILDER_BARS
    return averages.select(
        *SERIES, "open_time", F.col("ema").alias("ema_20"),
        F.when(started, F.try_divide(100 * F.col("gain"), F.col("gain") + F.col("loss"))).alias("rsi_14"),
        F.when(started, F.col("range")).alias("atr_14"))
