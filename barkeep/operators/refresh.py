"""Incremental refresh of derived bars for the buckets a batch touches.

:func:`refresh_archive` maintains an archive: it reads the minutes of the touched days only, and
combines longer bars from daily summaries. :func:`refresh_buckets` works on any table of base bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.time import DAY_MS, floor_to, utc_year
from barkeep.operators.batches import affected_base_rows, touched_buckets
from barkeep.operators.days import as_summaries, bars_of_days, ensure_days, key_aggregates
from barkeep.operators.resample import (OHLC, base_only, bucket_aggregates, canonical_layout, check_targets,
                                        drop_incomplete, with_buckets)
from barkeep.schema import BAR_COLUMNS, BAR_KEY
from barkeep.settings import BASE_INTERVAL
from barkeep.sources.archive import BarArchive

# Intervals longer than a day, combined from daily summaries.
COMBINED = ("1w", "1mo", "1yr")


def refresh_archive(archive: BarArchive, batch: DataFrame, labels, base_interval: str = BASE_INTERVAL) -> DataFrame:
    """Bring derived bars and daily summaries up to date after ``batch`` was written to the archive.

    Returns the derived bars of the touched buckets. A touched bucket that no longer yields
    a bar is removed.
    """
    labels = check_targets(labels)
    ensure_days(archive, base_interval)
    batch = base_only(batch, base_interval)
    days = batch.select("symbol", floor_to("open_time", DAY_MS).alias("day")).distinct().checkpoint(eager=True)
    short = [label for label in labels if label not in COMBINED]
    long = [label for label in labels if label in COMBINED]
    parts = (with_buckets(bars_of_days(archive, days, base_interval), list(dict.fromkeys([*short, "1d"])))
             .groupBy("symbol", "target", "bucket").agg(*bucket_aggregates(), *key_aggregates(base_interval)).checkpoint(eager=True))
    fresh_days = as_summaries(parts.where(F.col("target") == "1d"))
    touched = touched_buckets(batch, labels)
    fresh = canonical_layout(drop_incomplete(parts.where(F.col("target").isin(short))))
    if long:
        years = [row["near"] for row in days.select(F.explode(F.sequence(utc_year("day") - 1, utc_year("day") + 1)).alias("near"))
                 .distinct().collect()]
        # A week can straddle a year edge.
        all_days = (archive.read_days(years=years or [0]).join(fresh_days, ["symbol", "open_time"], "left_anti")
                    .unionByName(fresh_days))
        combined = with_buckets(all_days, long).groupBy("symbol", "target", "bucket").agg(*bucket_aggregates())
        fresh = fresh.unionByName(canonical_layout(drop_incomplete(combined)))
    fresh = fresh.join(touched, list(BAR_KEY), "left_semi").select(*BAR_COLUMNS).checkpoint(eager=True)
    archive.upsert(fresh.unionByName(fresh_days, allowMissingColumns=True), removals=touched)
    return fresh


def refresh_buckets(base_after: DataFrame, decoded: DataFrame, labels,
                    base_interval: str = BASE_INTERVAL) -> DataFrame:
    """Derived bars of every bucket the batch touches, from all base bars of the bucket.

    ``base_after`` is the base archive after the batch was applied, best with its
    ``year`` column. Only the touched series' years and one either side are read (a
    week can straddle a year edge), so a week or month spanning a year edge is rebuilt
    whole. Their bars are aggregated before the touched buckets are picked: the partial
    sums reduce a year of bars to a few rows before anything is shuffled. Buckets that
    yield no bar (missing open, high, low or close) are absent.
    """
    labels = check_targets(labels)
    touched = touched_buckets(decoded, labels).select(
        "symbol", F.col("interval").alias("target"), F.col("open_time").alias("bucket"))
    base = base_only(affected_base_rows(base_only(base_after, base_interval), decoded), base_interval)
    buckets = (with_buckets(base, labels).groupBy("symbol", "target", "bucket").agg(*bucket_aggregates())
               .join(touched, ["symbol", "target", "bucket"], "left_semi"))
    return canonical_layout(drop_incomplete(buckets))


def derived_counts(derived: DataFrame) -> DataFrame:
    """Derived bars per symbol."""
    return derived.groupBy("symbol").agg(F.count(F.lit(1)).alias("derived_bars"))


def derived_bars_per_run(stored: DataFrame, decoded: DataFrame, labels,
                         base_interval: str = BASE_INTERVAL) -> DataFrame:
    """Per run (batch_seq): derived bars in the buckets the run touches,
    counted on the bars after every run up to and including it is applied.

    Kept as running counts instead of replaying the runs: every version of a base bar
    adds to its bucket which prices it has, less what the key's version before had.
    Summed up in run order, a bucket knows after each run how many of its bars have an
    open, high, low and close; it counts when none of the four is missing.
    """
    labels = check_targets(labels)
    key = ["symbol", "open_time"]
    has = [F.col(c).isNotNull().cast("long").alias(c) for c in OHLC]
    # Stored bars outside the touched series' years (and one either side) can
    # not fall in a touched bucket.
    stored_versions = base_only(affected_base_rows(base_only(stored, base_interval), decoded), base_interval).select(
        *key, F.lit(None).cast("long").alias("run"), *has)
    landed_versions = (base_only(decoded, base_interval).groupBy(*key, F.col("batch_seq").alias("run"))
                       .agg(F.max_by(F.struct(*has), F.struct("landed_at", "page_id", "position")).alias("_w"))
                       .select(*key, "run", "_w.*"))
    in_order = Window.partitionBy(*key).orderBy(F.col("run").asc_nulls_first())
    changes = stored_versions.unionByName(landed_versions).select(
        *key, "run", *[(F.col(c) - F.coalesce(F.lag(c).over(in_order), F.lit(0))).alias(c) for c in OHLC])
    per_run = (with_buckets(changes, labels).groupBy("symbol", "target", "bucket", "run")
               .agg(*[F.sum(c).alias(c) for c in OHLC]))
    so_far = Window.partitionBy("symbol", "target", "bucket").orderBy(F.col("run").asc_nulls_first())
    complete = per_run.select("run", F.least(*[F.sum(c).over(so_far) for c in OHLC]).alias("least"))
    return (complete.where(F.col("run").isNotNull() & (F.col("least") > 0))
            .groupBy(F.col("run").alias("batch_seq")).agg(F.count(F.lit(1)).alias("derived")))
