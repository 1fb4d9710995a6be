"""Fill all holes of all series at once, and account for what stays missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.functions.time import DAY_MS, floor_to, required_width
from barkeep.operators.spans import by_day, disjoint, grid_times, known_spans
from barkeep.schema import BAR_COLUMNS, SERIES

_HOLE = [*SERIES, "gap_start"]


def _by_day(gaps: DataFrame) -> DataFrame:
    """The time strictly between each hole's neighbours, cut at days."""
    step = required_width(F.col("interval"))
    return by_day(gaps.select(*_HOLE, (F.col("gap_start") - step + 1).alias("since"), F.col("next_open_time").alias("until")))


def bars_in_gaps(gaps: DataFrame, upstream: DataFrame) -> DataFrame:
    """Upstream bars strictly between the stored neighbours of a hole, with its ``gap_start``."""
    holes = _by_day(gaps)
    return (upstream.select(*BAR_COLUMNS).withColumn("day", floor_to("open_time", DAY_MS)).join(holes, [*SERIES, "day"])
            .where((F.col("open_time") >= F.col("since")) & (F.col("open_time") < F.col("until")))
            .select(*BAR_COLUMNS, "gap_start"))


def account_for_gaps(gaps: DataFrame, added: DataFrame, known_gaps: DataFrame) -> DataFrame:
    """Split the missing times of each hole into filled, lacking upstream, and never fetched.

    ``gaps`` as :func:`~barkeep.operators.gaps.find_gaps` gives them, ``added`` as :func:`bars_in_gaps`.
    Times are those on the interval's grid. A time in several known gaps counts once.
    """
    step = required_width(F.col("interval"))
    known = disjoint(known_spans(known_gaps)).select(*SERIES, "day", F.col("since").alias("known_since"), F.col("until").alias("known_until"))
    lacking = (_by_day(gaps).join(known, [*SERIES, "day"]).groupBy(*_HOLE).agg(F.sum(grid_times(
        F.greatest("since", "known_since"), F.least("until", "known_until"), step)).alias("listed")))
    on_grid = (added.where(F.pmod("open_time", step) == 0).select(*_HOLE, "open_time", floor_to("open_time", DAY_MS).alias("day")))
    # Known pieces of a day are disjoint, so a bar is in one of them at most.
    within = (F.col("open_time") >= F.col("known_since")) & (F.col("open_time") < F.col("known_until"))
    filled = (on_grid.groupBy(*_HOLE).agg(F.count("*").alias("filled")).join(
        on_grid.join(known, [*SERIES, "day"]).where(within).groupBy(*_HOLE).agg(F.count("*").alias("listed_filled")), _HOLE, "left"))
    total = grid_times(F.col("gap_start") - step + 1, F.col("next_open_time"), step)
    counts = {name: F.coalesce(name, F.lit(0)) for name in ("listed", "filled", "listed_filled")}
    return (gaps.join(lacking, _HOLE, "left").join(filled, _HOLE, "left").withColumns({**counts, "missing_minutes": total})
            .withColumn("upstream_lacks", F.col("listed") - F.col("listed_filled"))
            .select(*_HOLE, "next_open_time", "missing_minutes", "filled", "upstream_lacks",
                    (F.col("missing_minutes") - F.col("filled") - F.col("upstream_lacks")).alias("unfetched")))
