"""Holes in series: consecutive keys further apart than the interval's width.

No computation here puts a whole series in one task or shuffles every key.
Keys are summarised per UTC-day chunk with map-side partial aggregates: the
first and last key, the keys off the interval grid, and the exact number of
distinct grid keys (per-chunk bitmaps of 64 grid slots, OR-ed together and
counted). A chunk whose keys are all on the grid and form one complete run
has no interior hole; holes between chunks come from a window over one row
per chunk. Only the keys of the remaining chunks (with a hole, an off-grid
key or a repeat) are shuffled and compared with ``lag``. When holes are
sparse, that is a small share of the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.parse import strict_long
from barkeep.functions.time import floor_to, required_width
from barkeep.operators.series import CHUNK_MS
from barkeep.schema import BAR_KEY, SERIES

_GRID_WORD_BITS = 64


def distinct_keys(bars: DataFrame) -> DataFrame:
    """Distinct (symbol, interval, open_time); copies count once."""
    return bars.select(*BAR_KEY).distinct()


def chunk_profile(keys: DataFrame, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """One row per (symbol, interval, chunk) holding keys.

    Columns: ``_chunk``, ``_step`` (the interval's width; a label without
    one fails the job), ``_lo`` and ``_hi`` (first and last key), ``_off``
    (keys off the grid, repeats counted), ``_grid_keys`` (distinct grid keys)
    and ``_complete`` (every key on the grid and no grid slot missing between
    the first and last key, so no interior hole).
    """
    step = required_width(F.col("interval"))
    k = (keys.select(*BAR_KEY)
         .withColumns({"_chunk": floor_to("open_time", chunk_ms), "_step": step}))
    on_grid = F.pmod(F.col("open_time"), F.col("_step")) == 0
    slot = F.floor((F.col("open_time") - F.col("_chunk")) / F.col("_step")).cast("long")
    # One partial aggregate per (chunk, 64-slot word); keys off the grid go to word -1.
    words = (k.withColumn("_slot", F.when(on_grid, slot))
             .withColumns({"_word": F.coalesce(F.floor(F.col("_slot") / _GRID_WORD_BITS), F.lit(-1)),
                           "_bit": F.pmod(F.col("_slot"), F.lit(_GRID_WORD_BITS)).cast("int")})
             .groupBy(*SERIES, "_chunk", "_word")
             .agg(F.min("open_time").alias("_lo"), F.max("open_time").alias("_hi"),
                  F.max("_step").alias("_step"),
                  F.sum(F.when(F.col("_slot").isNull(), 1).otherwise(0)).alias("_off"),
                  F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")))
    profile = words.groupBy(*SERIES, "_chunk").agg(
        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"), F.max("_step").alias("_step"),
        F.sum("_off").cast("long").alias("_off"),
        F.coalesce(F.sum(F.bit_count("_bits")), F.lit(0)).cast("long").alias("_grid_keys"))
    runs = F.floor((F.col("_hi") - F.col("_lo")) / F.col("_step")).cast("long") + 1
    return profile.withColumn("_complete", (F.col("_off") == 0) & (F.col("_grid_keys") == runs))


def hole_pairs(keys: DataFrame, chunk_ms: int = CHUNK_MS, profile: DataFrame | None = None) -> DataFrame:
    """Consecutive key pairs more than one step apart: (symbol, interval, prev, next, _step).

    Pairs across chunk edges come from the chunk profile; pairs inside a
    chunk are looked for only in chunks that are not complete runs. Given a ``profile``, ``keys``
    needs no others.
    """
    profile = chunk_profile(keys, chunk_ms) if profile is None else profile
    by_chunk = Window.partitionBy(*SERIES).orderBy("_chunk")
    across = (profile.select(*SERIES, F.lag("_hi").over(by_chunk).alias("prev"), F.col("_lo").alias("next"), "_step")
              .where(F.col("prev").isNotNull()))
    suspect = profile.where(~F.col("_complete")).select(*SERIES, "_chunk", "_step")
    # Copies are collapsed (map-side) before the window, so a day holding many
    # copies of its bars still reaches the window as at most one row per key.
    suspect_keys = (keys.select(*BAR_KEY).withColumn("_chunk", floor_to("open_time", chunk_ms))
                    .join(suspect.select(*SERIES, "_chunk"), [*SERIES, "_chunk"], "left_semi")
                    .distinct()
                    .join(suspect, [*SERIES, "_chunk"]))
    in_chunk = Window.partitionBy(*SERIES, "_chunk").orderBy("open_time")
    inner = (suspect_keys.select(*SERIES, F.lag("open_time").over(in_chunk).alias("prev"),
                                 F.col("open_time").alias("next"), "_step")
             .where(F.col("prev").isNotNull()))
    pairs = across.unionByName(inner)
    return pairs.where(F.col("next") - F.col("prev") > F.col("_step"))


def _as_gaps(holes: DataFrame) -> DataFrame:
    gap = F.col("next") - F.col("prev")
    return holes.select(
        *SERIES,
        (F.col("prev") + F.col("_step")).alias("gap_start"),
        F.col("next").alias("next_open_time"),
        (F.floor((gap + F.col("_step") - 1) / F.col("_step")) - 1).cast("long").alias("missing_bars"))


def find_gaps(keys: DataFrame) -> DataFrame:
    """Every interior hole of every series (none before the first or after the last key).

    ``keys`` may hold repeated keys.
    """
    return _as_gaps(hole_pairs(keys))


def bar_counts(keys: DataFrame) -> DataFrame:
    """First and last key and the exact number of distinct keys per series.

    ``keys`` may hold repeated keys: distinct grid keys come from the chunk
    bitmaps and only keys off the grid are de-duplicated directly.
    """
    profile = chunk_profile(keys)
    off_grid = (keys.select(*BAR_KEY).withColumn("_step", required_width(F.col("interval")))
                .where(F.pmod(F.col("open_time"), F.col("_step")) != 0)
                .groupBy(*SERIES).agg(F.count_distinct("open_time").alias("_off_keys")))
    return (profile.groupBy(*SERIES).agg(F.min("_lo").alias("first_open_time"),
                                           F.max("_hi").alias("last_open_time"),
                                           F.sum("_grid_keys").alias("_grid_keys"))
            .join(off_grid, list(SERIES), "left")
            .withColumn("bars", (F.col("_grid_keys") + F.coalesce(F.col("_off_keys"), F.lit(0))).cast("long"))
            .select(*SERIES, "first_open_time", "last_open_time", "bars"))


def coverage(keys: DataFrame) -> DataFrame:
    """Extent, bar count, number of holes, missing bars and longest hole per series."""
    holes = find_gaps(keys).groupBy(*SERIES).agg(F.count(F.lit(1)).alias("gaps"),
                                                 F.sum("missing_bars").alias("missing_bars"),
                                                 F.max("missing_bars").alias("longest_gap_bars"))
    return (bar_counts(keys).join(holes, list(SERIES), "left")
            .select(*SERIES, "first_open_time", "last_open_time", "bars",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("gaps", "missing_bars", "longest_gap_bars")]))


def first_gap(keys: DataFrame, bounds: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """First missing time per series within inclusive ``[lower, upper]``.

    ``bounds`` has one row per series (symbol, interval, lower, upper); the
    result adds ``gap_start_ms``. Among distinct keys within the bounds:
    none gives the lower bound; a first key after the lower bound gives the
    lower bound; otherwise the key before the first hole plus one step; and
    with no hole the last key plus one step, which may pass the upper bound.
    A step shorter than the width is not a hole. With a ``profile`` of the keys within the
    bounds, ``keys`` needs only those of incomplete chunks.
    """
    bounds = bounds.withColumn("_step", required_width(F.col("interval")))
    limits = bounds.select(*SERIES, "lower", "upper")
    inside = (keys.select(*BAR_KEY).join(limits, list(SERIES))
              .where(F.col("open_time").between(F.col("lower"), F.col("upper")))
              .select(*BAR_KEY))
    extent = (inside.groupBy(*SERIES).agg(F.min("open_time").alias("_first"), F.max("open_time").alias("_last")) if profile is None
              else profile.groupBy(*SERIES).agg(F.min("_lo").alias("_first"), F.max("_hi").alias("_last")))
    holes = (hole_pairs(inside, profile=profile)
             .groupBy(*SERIES).agg(F.min(F.col("prev") + F.col("_step")).alias("_hole")))
    joined = bounds.join(extent, list(SERIES), "left").join(holes, list(SERIES), "left")
    gap = (F.when(F.col("_first").isNull(), F.col("lower"))
           .when(F.col("_first") > F.col("lower"), F.col("lower"))
           .when(F.col("_hole").isNotNull(), F.col("_hole"))
           .otherwise(F.col("_last") + F.col("_step")))
    return joined.withColumn("gap_start_ms", gap.cast("long")).drop("_first", "_last", "_hole", "_step")


def known_times(spans: DataFrame) -> DataFrame:
    """Grid times inside spans of less than a day (symbol, interval, since, until), as keys."""
    step = required_width(F.col("interval"))
    first, last = F.col("since") + F.pmod(-F.col("since"), step), F.col("until") - 1 - F.pmod(F.col("until") - 1, step)
    return spans.where(first <= last).select(*SERIES, F.explode(F.sequence(first, last, step)).alias("open_time"))


def page_holes(classified_pages: DataFrame) -> DataFrame:
    """Holes between neighbouring rows of one loadable page.

    Rows of a page are consecutive upstream bars, so neighbours further apart
    than the width show a hole ``[earlier + width, later)`` that the exchange
    itself lacks, noted at the page's landing time. Worked out on the page's
    own row array: no shuffle.
    """
    rows = F.col("rows")
    step = F.col("_step")
    pairs = F.transform(
        F.sequence(F.lit(1), F.size(rows) - 1),
        lambda i: F.struct(strict_long(F.get(F.get(rows, i - 1), 0)).alias("prev"),
                           strict_long(F.get(F.get(rows, i), 0)).alias("next")))
    ok = classified_pages.where(F.col("reason").isNull() & (F.size(rows) >= 2))
    ok = ok.withColumn("_step", required_width(F.col("interval")))
    return (ok.select(*SERIES, "landed_at", "_step", F.explode(pairs).alias("p"))
            .where(F.col("p.next") - F.col("p.prev") > step)
            .select(*SERIES, (F.col("p.prev") + step).alias("gap_start_ms"),
                    F.col("p.next").alias("gap_end_ms"), F.col("landed_at").alias("noted_at")))


def merge_known_gaps(known_gaps: DataFrame, holes: DataFrame) -> DataFrame:
    """Listed and newly seen holes, one row per hole with its earliest sighting."""
    cols = [*SERIES, "gap_start_ms", "gap_end_ms"]
    return (known_gaps.select(*cols, "noted_at").unionByName(holes.select(*cols, "noted_at"))
            .groupBy(*cols).agg(F.min("noted_at").alias("noted_at")))
