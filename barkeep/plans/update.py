"""The scheduled archive update: repair the recent window, backfill history.

Each load is applied in a fixed order: base bars are upserted into the archive,
derived bars of the buckets the load touches are recomputed and upserted, and only
then is a new version of the series state written.

A run can be stopped at any moment and started again in the same folder. Everything it
decides on is written there once (the upstream bars, where a load starts, its bars,
its result, the state after it) and read back when it exists. So finished loads are
skipped, and one that was cut off is applied again with the same bars, which changes
nothing that was already done.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.operators.batches import batch_extent
from barkeep.operators.days import ensure_days, first_gap_by_days
from barkeep.operators.gaps import merge_known_gaps
from barkeep.operators.ranges import first_rows_per_series
from barkeep.operators.refresh import derived_counts, refresh_archive
from barkeep.operators.resample import check_targets
from barkeep.operators.series import tracked_only
from barkeep.operators.state import backfill_starts, merge_extents, series_key, state_layout
from barkeep.operators.versions import upstream_view
from barkeep.plans.sqlparts import BAR_SELECT, PAGES_CTE
from barkeep.plans.workspace import Workspace, archive_from_candles, table_once
from barkeep.sources.archive import BarArchive
from barkeep.schema import BAR_COLUMNS, SERIES
from barkeep.settings import (BACKFILL_STEPS, BASE_INTERVAL, DEFAULT_AS_OF_MS, PAGE_ROWS,
                              REPAIR_LOOKBACK_MS)
from barkeep.sources.pages import decoded_bars, rejected_pages
from barkeep.sources.tables import collect_enabled_targets, read_table


class ArchiveUpdate:
    """One update run over a workspace archive, state table and landed upstream bars.

    With ``known_gaps``, holes that the exchange itself lacks never pin a backfill, and
    every backfill load adds the hole it found before its first bar.
    """

    def __init__(self, spark: SparkSession, archive: BarArchive, work_root: str, upstream: DataFrame,
                 state: DataFrame, markets: DataFrame, labels, as_of_ms: int,
                 base_interval: str = BASE_INTERVAL, known_gaps: DataFrame | None = None):
        self.spark = spark
        self.archive = archive
        self.work_root = work_root.rstrip("/")
        self.upstream = upstream
        self.markets = markets
        self.labels = check_targets(labels)
        self.as_of_ms = as_of_ms
        self.base_interval = base_interval
        self.loads = 0
        self.state = self._once("series_state/v00000", lambda: state_layout(state))
        self.known_gaps = known_gaps
        self.summaries: list[DataFrame] = []

    def _once(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        return table_once(self.spark, f"{self.work_root}/{name}", make)

    def base_bars(self) -> DataFrame:
        return self.archive.read_bars(intervals=[self.base_interval])

    def _apply(self, bars: DataFrame, count_new: bool) -> DataFrame:
        """Write one load of base bars and what derives from it; extents and counts per series."""
        stats = self.archive.upsert(bars, with_stats=count_new)
        fresh = refresh_archive(self.archive, bars, self.labels, self.base_interval)
        result = (batch_extent(bars).join(derived_counts(fresh), "symbol", "left")
                  .withColumn("rows_written", F.col("rows") + F.coalesce(F.col("derived_bars"), F.lit(0)))
                  .drop("derived_bars"))
        if count_new:
            new = stats.groupBy(*SERIES).agg(F.sum("rows_new").alias("rows_new"))
            result = result.join(new, list(SERIES), "left")
        return result

    def load(self, make_bars: Callable[[], DataFrame], reason: str, count_new: bool = False) -> tuple[DataFrame, DataFrame]:
        """Apply the next load of base bars; returns its bars, and per series its extent,
        rows_written and with ``count_new`` the number of keys the archive did not hold."""
        folder = f"loads/{self.loads:05d}"
        bars = self._once(f"{folder}/bars", lambda: make_bars().select(*BAR_COLUMNS))
        result = self._once(f"{folder}/result", lambda: self._apply(bars, count_new))
        self.loads += 1
        self.state = self._once(f"series_state/v{self.loads:05d}", lambda: self._state_after(result, reason))
        self.summaries.append(result.select(F.lit(reason).alias("reason"), *SERIES, "rows_written", "rows"))
        return bars, result

    def _state_after(self, result: DataFrame, reason: str) -> DataFrame:
        newest = result.select(series_key().alias("series_key"), F.col("newest_open_time").alias("_newest"))
        state = (merge_extents(self.state, result.drop("rows_written"), result.select(*SERIES, "rows_written"), self.as_of_ms)
                 .join(newest, "series_key", "left"))
        moved = (("last_repaired_through_ms", F.col("_newest")) if reason == "repair"
                 else ("backfill_cursor_ms", F.col("_newest") + 1))
        return state_layout(state.withColumn(moved[0], F.coalesce(moved[1], F.col(moved[0]))))

    def repair(self, lookback_ms: int) -> DataFrame:
        """Reload every upstream bar of tracked markets in [as_of - lookback, as_of]."""
        return self.load(lambda: (
            tracked_only(self.upstream, self.markets)
            .where(F.col("interval") == self.base_interval)
            .where(F.col("open_time").between(self.as_of_ms - lookback_ms, self.as_of_ms))), "repair")[0]

    def backfill_step(self, page_rows: int, series: DataFrame | None = None,
                      count_new: bool = False) -> DataFrame:
        """Load the next page of every tracked series (or of ``series`` only).

        Returns per series: start_ms, rows_loaded, newest_open_time and the
        new cursor (the newest key + 1, or the saved cursor when nothing loads).
        """
        def find_starts() -> DataFrame:
            ensure_days(self.archive, self.base_interval)
            markets = self.markets if series is None else self.markets.join(series.select("symbol"), "symbol", "left_semi")
            return backfill_starts(lambda bounds: first_gap_by_days(self.archive, bounds, self.known_gaps, self.base_interval),
                                   self.state, markets, self.as_of_ms, self.base_interval)

        starts = self._once(f"loads/{self.loads:05d}/starts", find_starts)
        cursor_before = self.state.select("series_key", "backfill_cursor_ms")
        result = self.load(lambda: first_rows_per_series(self.upstream.select(*BAR_COLUMNS), starts, page_rows),
                           "backfill", count_new)[1]
        if self.known_gaps is not None:
            known = self.known_gaps
            self.known_gaps = self._once(f"known_gaps/v{self.loads:05d}", lambda: merge_known_gaps(
                known, self._holes_before(starts, result)))
        out = (starts.join(result, list(SERIES), "left")
               .withColumn("series_key", series_key())
               .join(cursor_before, "series_key", "left"))
        cols = [*SERIES, "start_ms",
                F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows_loaded"),
                F.col("newest_open_time"),
                F.coalesce(F.col("newest_open_time") + 1, F.col("backfill_cursor_ms")).alias("new_cursor_ms")]
        if count_new:
            cols.append(F.coalesce(F.col("rows_new"), F.lit(0)).cast("long").alias("rows_new"))
        return out.select(*cols)

    def _holes_before(self, starts: DataFrame, result: DataFrame) -> DataFrame:
        """What upstream lacks between the start of each load and its first bar."""
        return (starts.where("start_ms > 0").join(result, list(SERIES)).where("start_ms < oldest_open_time")
                .select(*SERIES, F.col("start_ms").alias("gap_start_ms"), F.col("oldest_open_time").alias("gap_end_ms"),
                        F.timestamp_millis(F.lit(self.as_of_ms)).alias("noted_at")))


def prepare_update(spark: SparkSession, archive: BarArchive, work_root: str, pages: DataFrame,
                   state: DataFrame, markets: DataFrame, labels, as_of_ms: int,
                   known_gaps: DataFrame | None = None) -> ArchiveUpdate:
    """An update run over an existing archive, fed by landed ``pages``.

    Invalid pages go to ``<work_root>/quarantine``; the winning landed version of every
    bar is written as the run's upstream, where time filters reach the scan; state
    versions are written under ``<work_root>/series_state``. Called again with the same
    ``work_root``, it resumes the run.
    """
    root = work_root.rstrip("/")
    table_once(spark, f"{root}/quarantine", lambda: rejected_pages(pages))
    upstream = table_once(spark, f"{root}/upstream", lambda: upstream_view(decoded_bars(pages)))
    return ArchiveUpdate(spark, archive, root, upstream, state, markets, labels, as_of_ms, known_gaps=known_gaps)


def run_scheduled_update(run: ArchiveUpdate, lookback_ms: int = REPAIR_LOOKBACK_MS, steps: int = BACKFILL_STEPS,
                         page_rows: int = PAGE_ROWS, most_loads: int | None = None) -> DataFrame | None:
    """Repair, then up to ``steps`` backfill steps; returns the run summary.

    A backfill step that loads nothing ends that series' backfill. The summary (loads,
    rows received, rows written per kind of load) is also written to
    ``<work_root>/run_summary``. With ``most_loads`` the run stops after that many loads
    in total, finished ones included, and returns nothing if some are left.
    """
    run.repair(lookback_ms)
    active = None
    for _ in range(steps):
        if run.loads == most_loads:
            return None
        active = run.backfill_step(page_rows, series=active).where(F.col("rows_loaded") > 0).select(*SERIES)
        if active.isEmpty():
            break
    summary = reduce(DataFrame.unionByName, run.summaries)
    return table_once(run.spark, f"{run.work_root}/run_summary", lambda: summary.groupBy("reason").agg(
        F.count(F.lit(1)).alias("loads"), F.sum("rows").alias("rows_received"), F.sum("rows_written").alias("rows_written")))


def _resume(spark: SparkSession, tables_dir: str, ws: Workspace, as_of_ms: int, skip_known_gaps: bool = False) -> ArchiveUpdate:
    labels = collect_enabled_targets(read_table(spark, tables_dir, "target_intervals"))
    return prepare_update(spark, ws.archive, ws.root, read_table(spark, tables_dir, "kline_pages"),
                          read_table(spark, tables_dir, "series_state"), read_table(spark, tables_dir, "markets"),
                          labels, as_of_ms, read_table(spark, tables_dir, "known_gaps") if skip_known_gaps else None)


def _run(spark: SparkSession, tables_dir: str, purpose: str, as_of_ms: int) -> ArchiveUpdate:
    return _resume(spark, tables_dir, archive_from_candles(spark, tables_dir, purpose), as_of_ms)


def repair_lookback(spark: SparkSession, tables_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                    lookback_ms: int = REPAIR_LOOKBACK_MS) -> DataFrame:
    """Upstream bars of tracked markets in the lookback window, upserted over the archive.

    The state records, per series, the newest key the repair received.
    """
    return _run(spark, tables_dir, "repair", as_of_ms).repair(lookback_ms)


def backfill_step(spark: SparkSession, tables_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                  page_rows: int = PAGE_ROWS) -> DataFrame:
    """The next page of older history for every tracked series, and its new cursor."""
    return _run(spark, tables_dir, "backfill", as_of_ms).backfill_step(page_rows)


def unsettled_series(step: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Series of a backfill step that stored a new key or moved their state, from ``before`` to ``after``.

    Every later load of another series would start at the same place and store the same bars again.
    """
    progress = ["series_key", "backfill_cursor_ms", "first_open_time_ms"]
    moved = after.select(*progress).subtract(before.select(*progress)).select("series_key")
    keyed = step.withColumn("series_key", series_key())
    going_on = keyed.where("rows_new > 0").select("series_key").union(moved)
    return keyed.join(going_on, "series_key", "left_semi").select(*SERIES).distinct()


def backfill_until_done(spark: SparkSession, tables_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                        page_rows: int = PAGE_ROWS) -> DataFrame:
    """Backfill rounds over all tracked series until a round adds no new stored key.

    Every round reads the archive and state the previous round wrote, so each
    round's lineage starts from stored tables. A series pinned by a hole that
    upstream also lacks reloads the same page and adds nothing; once such a load has
    changed neither its keys nor its state, it takes no part in further rounds.
    """
    run = _run(spark, tables_dir, "backfill-all", as_of_ms)
    counts = active = None
    while True:
        before = run.state
        step = run.backfill_step(page_rows, series=active, count_new=True)
        added = (step.where(F.col("rows_new") > 0).select(*SERIES).withColumn("_round", F.lit(1))
                 .checkpoint(eager=True))
        if added.isEmpty():
            break
        counts = added if counts is None else (counts.unionByName(added).groupBy(*SERIES)
                                               .agg(F.sum("_round").alias("_round")).checkpoint(eager=True))
        active = unsettled_series(step, before, run.state).checkpoint(eager=True)
    if counts is None:
        counts = run.spark.createDataFrame([], "symbol string, interval string, _round long")
    series = (tracked_only(run.markets.select("symbol"), run.markets).distinct()
              .withColumn("interval", F.lit(run.base_interval)))
    stored = run.base_bars().groupBy(*SERIES).agg(F.count_distinct("open_time").alias("stored_bars"))
    cursors = run.state.select("series_key", F.col("backfill_cursor_ms").alias("final_cursor_ms"))
    return (series.withColumn("series_key", series_key())
            .join(counts, list(SERIES), "left").join(cursors, "series_key", "left").join(stored, list(SERIES), "left")
            .select(*SERIES, F.coalesce(F.col("_round"), F.lit(0)).cast("long").alias("rounds_loading"),
                    "final_cursor_ms", F.coalesce(F.col("stored_bars"), F.lit(0)).cast("long").alias("stored_bars")))


def daily_update(spark: SparkSession, tables_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                 lookback_ms: int = REPAIR_LOOKBACK_MS, steps: int = BACKFILL_STEPS,
                 page_rows: int = PAGE_ROWS) -> DataFrame:
    """The scheduled run over an archive built from ``candles``: repair, then up
    to ``steps`` backfill steps (see :func:`run_scheduled_update`); returns
    the base archive afterwards."""
    run = _run(spark, tables_dir, "daily", as_of_ms)
    run_scheduled_update(run, lookback_ms, steps, page_rows)
    return run.base_bars()


def resume_update(spark: SparkSession, tables_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                  lookback_ms: int = REPAIR_LOOKBACK_MS, steps: int = BACKFILL_STEPS,
                  page_rows: int = PAGE_ROWS) -> DataFrame:
    """The scheduled run with known holes skipped, stopped after every load and resumed;
    returns the series state, which equals that of an unbroken run."""
    ws = archive_from_candles(spark, tables_dir, "resume")
    for loads in range(1, steps + 2):
        run = _resume(spark, tables_dir, ws, as_of_ms, skip_known_gaps=True)
        if run_scheduled_update(run, lookback_ms, steps, page_rows, most_loads=loads) is not None:
            break
    return run.state


# Reference SQL (DuckDB) for the repair rows, used by the tests.
REPAIR_LOOKBACK_SQL = f"""WITH {PAGES_CTE}
SELECT {BAR_SELECT} FROM upstream
WHERE symbol IN (SELECT symbol FROM markets WHERE tracked) AND "interval" = '1m'
  AND open_time BETWEEN {DEFAULT_AS_OF_MS - REPAIR_LOOKBACK_MS} AND {DEFAULT_AS_OF_MS}"""
