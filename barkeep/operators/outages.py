"""Times when most markets lack bars at once: a sweep over the edges of holes.

Between two edges nothing changes, so an edge carries how many markets begin or cease to be live
or to lack bars, and running sums give the state after it. The sums are taken within UTC days and
offset by those of earlier days (one row per day), so the work spreads over many tasks
and depends on the number of holes, not of minutes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.time import DAY_MS, floor_to
from barkeep.operators.gaps import bar_counts, find_gaps

MINUTE_MS = 60_000


def with_running_sums(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each column by its sum over all rows up to this one by ``at`` (unique)."""
    days = rows.withColumn("_day", floor_to("at", DAY_MS))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (days.groupBy("_day").agg(*[F.sum(name).alias(name) for name in columns])
               .select("_day", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in columns]))
    so_far = Window.partitionBy("_day").orderBy("at")
    return (days.join(offsets, "_day").withColumns({name: F.sum(name).over(so_far) + F.col(f"_{name}") for name in columns})
            .select(*rows.columns))


def _with_next(rows: DataFrame) -> DataFrame:
    """Add ``until``, the next row's ``at``; the last row goes."""
    days = rows.withColumn("_day", floor_to("at", DAY_MS))
    following = (days.groupBy("_day").agg(F.min("at").alias("_first"))
                 .select("_day", F.lead("_first").over(Window.orderBy("_day")).alias("_following")))
    inside = F.lead("at").over(Window.partitionBy("_day").orderBy("at"))
    return (days.join(following, "_day").withColumn("until", F.coalesce(inside, "_following")).where("until IS NOT NULL")
            .select(*rows.columns, "until"))


def shared_outages(keys: DataFrame, longest_ms: int) -> DataFrame:
    """Longest runs of minutes that at least two live markets, and more than half of them, lack.

    ``keys`` (symbol, interval, open_time) are those of one base interval. A hole lies between two minutes
    that a market has. Longer ones than ``longest_ms`` are history not loaded yet: there the market isn't live.
    """
    minutes = keys.select("symbol", F.lit("1m").alias("interval"), floor_to("open_time", MINUTE_MS).alias("open_time"))
    holes = find_gaps(minutes).select("symbol", F.col("gap_start").alias("since"), F.col("next_open_time").alias("until"))
    short = F.col("until") - F.col("since") <= longest_ms

    def edges(spans: DataFrame, name: str, sign: int) -> list[DataFrame]:
        other = {"live": "lacking", "lacking": "live"}[name]
        return [spans.select(F.col(at).alias("at"), F.lit(value).alias(name), F.lit(0).alias(other))
                for at, value in (("since", sign), ("until", -sign))]

    extents = bar_counts(minutes).select(F.col("first_open_time").alias("since"), (F.col("last_open_time") + MINUTE_MS).alias("until"))
    changes = reduce(DataFrame.unionByName, [*edges(extents, "live", 1), *edges(holes.where(~short), "live", -1),
                                             *edges(holes.where(short), "lacking", 1)])
    states = with_running_sums(changes.groupBy("at").agg(F.sum("live").alias("live"), F.sum("lacking").alias("lacking")), ["live", "lacking"])
    shared: Column = (F.col("lacking") >= 2) & (2 * F.col("lacking") > F.col("live"))
    # States without an outage number the runs between them.
    runs = with_running_sums(_with_next(states).withColumns({"shared": shared, "run": (~shared).cast("int")}), ["run"])
    return (runs.where("shared").groupBy("run").agg(
        F.min("at").alias("outage_start"), F.max("until").alias("outage_end"), F.max("lacking").alias("peak_markets"),
        F.sum(F.col("lacking") * (F.col("until") - F.col("at")) / MINUTE_MS).cast("long").alias("missing_bars")).drop("run"))
