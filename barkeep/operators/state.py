"""Series state: progress per (symbol, interval), merged as tables.

The state table has one row per ``series_key`` (``SYMBOL:INTERVAL``) with the
backfill cursor, first and latest stored times, the rows written by the last
load, the time repair reached and the time of the last update. Every change
is a join of the old state with a per-series summary; the result is written
as a new table version, never in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.schema import SERIES, STATE_COLUMNS
from barkeep.settings import BASE_INTERVAL


def series_key(symbol="symbol", interval="interval") -> Column:
    return F.concat_ws(":", F.col(symbol), F.col(interval))


def split_series_key(state: DataFrame) -> DataFrame:
    """Add symbol and interval, split at the last ':' of the series key."""
    return state.withColumns({
        "symbol": F.regexp_extract("series_key", r"^(.*):([^:]*)$", 1),
        "interval": F.regexp_extract("series_key", r"^(.*):([^:]*)$", 2),
    })


def state_layout(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast("string" if c == "series_key" else "long").alias(c) for c in STATE_COLUMNS])


def tracked_series(markets: DataFrame, base_interval: str = BASE_INTERVAL) -> DataFrame:
    return (markets.where(F.col("tracked")).select("symbol").distinct()
            .withColumn("interval", F.lit(base_interval)))


def backfill_starts(first_gaps: Callable[[DataFrame], DataFrame], state: DataFrame, markets: DataFrame, as_of_ms: int,
                    base_interval: str = BASE_INTERVAL) -> DataFrame:
    """Where each tracked series' next backfill load starts.

    The cursor is the saved ``backfill_cursor_ms`` (0 when absent). A zero
    cursor starts at 0. Otherwise the start is the lesser of the cursor and
    the first hole between ``first_open_time_ms`` (the cursor when NULL) and
    ``as_of_ms``, which ``first_gaps`` finds for a table of bounds (see :func:`barkeep.operators.gaps.first_gap`
    and :func:`barkeep.operators.days.first_gap_by_days`).
    """
    series = tracked_series(markets, base_interval).withColumn("series_key", series_key())
    joined = (series.join(state.select("series_key", "backfill_cursor_ms", "first_open_time_ms"),
                          "series_key", "left")
              .withColumn("cursor_ms", F.coalesce(F.col("backfill_cursor_ms"), F.lit(0)).cast("long")))
    bounds = (joined.where(F.col("cursor_ms") != 0)
              .select(*SERIES,
                      F.coalesce(F.col("first_open_time_ms"), F.col("cursor_ms")).alias("lower"),
                      F.lit(as_of_ms).cast("long").alias("upper")))
    gaps = first_gaps(bounds).select(*SERIES, "gap_start_ms")
    out = joined.join(gaps, list(SERIES), "left")
    return out.select(
        *SERIES, "cursor_ms",
        F.when(F.col("cursor_ms") != 0, F.col("gap_start_ms")).alias("gap_start_ms"),
        F.when(F.col("cursor_ms") == 0, F.lit(0))
        .otherwise(F.least(F.col("cursor_ms"), F.col("gap_start_ms"))).cast("long").alias("start_ms"))


def merge_extents(state: DataFrame, extents: DataFrame, rows_written: DataFrame, as_of_ms: int) -> DataFrame:
    """Fold a batch's per-series extents into the state.

    ``extents``: symbol, interval, oldest_open_time, newest_open_time.
    ``rows_written``: symbol, interval, rows_written. For series in the batch
    the first time widens (a NULL state value is ignored), the latest time is
    the greater of the state (NULL as 0) and the batch, the row count and
    update time are overwritten; cursor and repair time are kept. Other
    series keep every value; new series are added.
    """
    batch = (extents.join(rows_written, list(SERIES), "left")
             .withColumn("series_key", series_key())
             .select("series_key", "oldest_open_time", "newest_open_time", "rows_written"))
    j = state.join(batch, "series_key", "full_outer")
    in_batch = F.col("newest_open_time").isNotNull()
    return state_layout(j.select(
        "series_key", "backfill_cursor_ms",
        F.when(in_batch, F.least("first_open_time_ms", "oldest_open_time"))
        .otherwise(F.col("first_open_time_ms")).alias("first_open_time_ms"),
        "last_repaired_through_ms",
        F.when(in_batch, F.coalesce(F.col("rows_written"), F.lit(0)))
        .otherwise(F.col("last_rows_written")).alias("last_rows_written"),
        F.when(in_batch, F.greatest(F.coalesce(F.col("latest_open_time_ms"), F.lit(0)), F.col("newest_open_time")))
        .otherwise(F.col("latest_open_time_ms")).alias("latest_open_time_ms"),
        F.when(in_batch, F.lit(as_of_ms)).otherwise(F.col("updated_at_ms")).alias("updated_at_ms")))


def stored_extents(bars: DataFrame) -> DataFrame:
    """Min and max stored open_time per series, with its key."""
    return (bars.groupBy(*SERIES).agg(F.min("open_time").alias("archive_first_ms"),
                                      F.max("open_time").alias("archive_latest_ms"))
            .withColumn("series_key", series_key()))


def reconcile(state: DataFrame, bars: DataFrame) -> DataFrame:
    """Widen first and latest times to what is stored; NULLs and absent sides are ignored."""
    ext = stored_extents(bars).select("series_key", "archive_first_ms", "archive_latest_ms")
    j = state.join(ext, "series_key", "full_outer")
    return state_layout(j.withColumns({
        "first_open_time_ms": F.least("first_open_time_ms", "archive_first_ms"),
        "latest_open_time_ms": F.greatest("latest_open_time_ms", "archive_latest_ms"),
    }))


def drift(state: DataFrame, bars: DataFrame) -> DataFrame:
    """Series whose saved state disagrees with the archive, with the first finding."""
    ext = stored_extents(bars).select("series_key", "archive_latest_ms", F.lit(True).alias("_stored"))
    st = state.select("series_key", F.col("latest_open_time_ms").alias("state_latest_ms"), F.lit(True).alias("_state"))
    j = st.join(ext, "series_key", "full_outer")
    kind = (F.when(F.col("_state").isNull(), F.lit("no_state"))
            .when(F.col("_stored").isNull(), F.lit("no_bars"))
            .when(F.col("state_latest_ms").isNull() | (F.col("state_latest_ms") < F.col("archive_latest_ms")),
                  F.lit("behind"))
            .when(F.col("state_latest_ms") > F.col("archive_latest_ms"), F.lit("ahead")))
    return (j.select("series_key", kind.alias("kind"), "state_latest_ms", "archive_latest_ms")
            .where(F.col("kind").isNotNull()))


def fresh_state(base: DataFrame, derived_counts: DataFrame, as_of_ms: int) -> DataFrame:
    """State of a new archive built from ``base`` bars.

    ``derived_counts``: symbol, derived_bars. The cursor is one past the
    newest key; rows written are the base rows plus the series' derived bars.
    """
    ext = base.groupBy(*SERIES).agg(F.min("open_time").alias("first_open_time_ms"),
                                    F.max("open_time").alias("latest_open_time_ms"),
                                    F.count(F.lit(1)).alias("base_rows"))
    j = ext.join(derived_counts, "symbol", "left")
    return state_layout(j.select(
        series_key().alias("series_key"),
        (F.col("latest_open_time_ms") + 1).alias("backfill_cursor_ms"),
        "first_open_time_ms",
        F.lit(None).alias("last_repaired_through_ms"),
        (F.col("base_rows") + F.coalesce(F.col("derived_bars"), F.lit(0))).alias("last_rows_written"),
        "latest_open_time_ms",
        F.lit(as_of_ms).alias("updated_at_ms")))


def repair_ranges(markets: DataFrame, as_of_ms: int, lookback_ms: int,
                  base_interval: str = BASE_INTERVAL) -> DataFrame:
    """One repair range per tracked market: the lookback window before the clock."""
    return tracked_series(markets, base_interval).select(
        "symbol", "interval",
        F.lit(as_of_ms - lookback_ms).cast("long").alias("start_ms"),
        F.lit(as_of_ms).cast("long").alias("end_ms"),
        F.lit("repair").alias("reason"))
