"""Data-quality views of stored bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.functions.time import interval_width
from barkeep.schema import BAR_KEY, MEASURES, SERIES, VALUE_COLUMNS


def bar_quality(bars: DataFrame) -> DataFrame:
    """Per series: bars, and counts of the known kinds of dirt.

    ``inverted_range``: low above high. ``off_grid``: open_time not a multiple
    of the interval's width. ``no_prices``: open, high, low and close all
    missing. ``zero_volume``: volume and trades both zero.
    ``odd_close_time``: close_time other than open_time + width - 1.
    Input: unique bars with NaN read as NULL.
    """
    width = interval_width(F.col("interval")).cast("long")
    flags = {
        "inverted_range": F.col("low") > F.col("high"),
        "off_grid": F.pmod(F.col("open_time"), width) != 0,
        "no_prices": (F.col("open").isNull() & F.col("high").isNull() & F.col("low").isNull()
                      & F.col("close").isNull()),
        "zero_volume": (F.col("volume") == 0) & (F.col("number_of_trades") == 0),
        "odd_close_time": F.col("close_time") != F.col("open_time") + width - 1,
    }
    return bars.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("bars"),
        *[F.sum(F.when(cond, 1).otherwise(0)).cast("long").alias(name) for name, cond in flags.items()])


def stale_series(bars: DataFrame, markets: DataFrame, as_of_ms: int, max_age_ms: int,
                 base_interval: str) -> DataFrame:
    """Tracked markets whose newest base bar is older than ``max_age_ms`` before
    the clock, or that have no bar at all."""
    tracked = markets.where(F.col("tracked")).select("symbol").distinct()
    newest = (bars.where(F.col("interval") == base_interval)
              .groupBy("symbol").agg(F.max("open_time").alias("latest_open_time")))
    return (tracked.join(newest, "symbol", "left")
            .where(F.col("latest_open_time").isNull()
                   | (F.col("latest_open_time") < F.lit(as_of_ms - max_age_ms)))
            .select("symbol", F.lit(base_interval).alias("interval"), "latest_open_time",
                    (F.lit(as_of_ms) - F.col("latest_open_time")).alias("age_ms")))


def bar_differences(stored: DataFrame, rebuilt: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Keys where two sets of unique bars disagree.

    ``kind`` is missing (only rebuilt), extra (only stored) or different;
    ``changed_columns`` lists the differing value columns of the last kind. Doubles
    within ``tolerance`` of the larger magnitude are equal, since sums depend on the
    order of their terms. NULL equals only NULL.
    """
    def differs(name: str) -> Column:
        old, new = F.col(f"s.{name}"), F.col(f"r.{name}")
        if name not in MEASURES:
            return ~old.eqNullSafe(new)
        apart = F.abs(old - new) > tolerance * F.greatest(F.abs(old), F.abs(new))
        return F.coalesce(apart, ~old.eqNullSafe(new))

    changed = F.array_compact(F.array(*[F.when(differs(name), F.lit(name)) for name in VALUE_COLUMNS]))
    on = [F.col(f"s.{name}") == F.col(f"r.{name}") for name in BAR_KEY]
    only_rebuilt, only_stored = F.col("s.open_time").isNull(), F.col("r.open_time").isNull()
    return (stored.alias("s").join(rebuilt.alias("r"), on, "full_outer")
            .select(*[F.coalesce(f"s.{name}", f"r.{name}").alias(name) for name in BAR_KEY],
                    F.when(only_rebuilt, "missing").when(only_stored, "extra").otherwise("different").alias("kind"),
                    F.when(only_rebuilt | only_stored, F.array().cast("array<string>")).otherwise(changed)
                    .alias("changed_columns"))
            .where((F.col("kind") != "different") | (F.size("changed_columns") > 0)))
