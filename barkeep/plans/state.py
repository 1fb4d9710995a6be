"""State, range and derived-bar maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.operators.batches import affected_base_rows, batch_extent, touched_buckets
from barkeep.operators.ranges import slice_ranges
from barkeep.operators.refresh import derived_bars_per_run, derived_counts, refresh_archive, refresh_buckets
from barkeep.operators.resample import check_targets, resample
from barkeep.operators.state import drift, fresh_state, merge_extents, reconcile, repair_ranges
from barkeep.operators.versions import apply_batch, upstream_view
from barkeep.plans.sqlparts import (BAR_SELECT, ENABLED_LABELS, PAGES_CTE, STORED_BARS_CTE, bucket_sql,
                                    resample_sql)
from barkeep.plans.workspace import Workspace, with_rollups, write_table
from barkeep.schema import BAR_KEY, SERIES
from barkeep.settings import DEFAULT_AS_OF_MS, REPAIR_LOOKBACK_MS
from barkeep.sources.pages import classify_pages, decoded_bars, rejected_pages
from barkeep.sources.tables import collect_enabled_targets, nan_to_null, read_stored_bars, read_table


def _labels(spark: SparkSession, tables_dir: str) -> list[str]:
    return check_targets(collect_enabled_targets(read_table(spark, tables_dir, "target_intervals")))


def batch_rows_written(base_after: DataFrame, decoded: DataFrame, labels) -> DataFrame:
    """Rows a batch writes per series: its rows plus the derived bars of the
    buckets it touches, counted on the bars after the batch is applied."""
    derived = derived_counts(refresh_buckets(base_after, decoded, labels))
    return (batch_extent(decoded).join(derived, "symbol", "left")
            .select(*SERIES, (F.col("rows") + F.coalesce(F.col("derived_bars"), F.lit(0))).alias("rows_written")))


def merge_series_state(spark: SparkSession, tables_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Series state after folding in the landed batch, written as a new version."""
    decoded = decoded_bars(read_table(spark, tables_dir, "kline_pages")).checkpoint(eager=True)
    # Only stored bars near the batch can share a bucket with it.
    nearby = affected_base_rows(read_stored_bars(spark, tables_dir), decoded)
    after = apply_batch(nearby, decoded)
    written = batch_rows_written(after, decoded, _labels(spark, tables_dir))
    merged = merge_extents(read_table(spark, tables_dir, "series_state"), batch_extent(decoded), written, as_of_ms)
    return write_table(merged, Workspace.create(spark, "state").path("series_state"))


def reconcile_state_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series state widened to what the archive stores, written as a new version."""
    fixed = reconcile(read_table(spark, tables_dir, "series_state"), read_table(spark, tables_dir, "candles"))
    return write_table(fixed, Workspace.create(spark, "state").path("series_state"))


def state_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series whose saved state disagrees with the archive."""
    return drift(read_table(spark, tables_dir, "series_state"), read_table(spark, tables_dir, "candles"))


def plan_repair_ranges(spark: SparkSession, tables_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                       lookback_ms: int = REPAIR_LOOKBACK_MS) -> DataFrame:
    """One repair range per tracked market over the lookback window."""
    return repair_ranges(read_table(spark, tables_dir, "markets"), as_of_ms, lookback_ms)


def slice_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each requested load range, its earliest stored bars up to the page limit."""
    return slice_ranges(nan_to_null(read_table(spark, tables_dir, "candles")), read_table(spark, tables_dir, "load_ranges"))


def pages_to_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enabled derived interval straight from the winning landed bars."""
    upstream = upstream_view(decoded_bars(read_table(spark, tables_dir, "kline_pages")))
    return resample(upstream, _labels(spark, tables_dir))


def initial_load(spark: SparkSession, tables_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """A new archive from landed pages alone: base bars, derived bars and fresh state."""
    pages = read_table(spark, tables_dir, "kline_pages")
    ws = Workspace.create(spark, "initial-load")
    rejected_pages(pages).write.parquet(ws.path("quarantine"))
    ws.archive.write_new(upstream_view(decoded_bars(pages)))
    base = ws.archive.read_bars(intervals=["1m"])
    derived = resample(base, _labels(spark, tables_dir))
    ws.archive.upsert(derived)
    counts = derived_counts(ws.archive.read_bars().join(F.broadcast(_label_frame(spark, tables_dir)),
                                                        "interval", "left_semi"))
    state = fresh_state(base, counts, as_of_ms)
    return write_table(state, ws.path("series_state"))


def _label_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The settings table has one row per derived label and does not grow.
    return spark.createDataFrame([(lab,) for lab in _labels(spark, tables_dir)], "interval string")


def refresh_derived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived bars recomputed for the buckets the landed batch touches.

    The workspace archive starts as the stored base bars, their full rollup and daily
    summaries; the batch is upserted into the base, then only touched buckets
    are recomputed, from the minutes of touched days and the summaries of others (a touched bucket that no longer
    yields a bar is removed). Returns the derived bars of the touched buckets.
    """
    labels = _labels(spark, tables_dir)
    pages = read_table(spark, tables_dir, "kline_pages")
    # Decoded once: the batch feeds the base upsert, the touched buckets and the refresh.
    decoded = decoded_bars(pages).checkpoint(eager=True)
    ws = Workspace.create(spark, "refresh")
    stored = read_stored_bars(spark, tables_dir)
    ws.archive.write_new(with_rollups(stored, labels))
    ws.archive.upsert(decoded)
    refresh_archive(ws.archive, decoded, labels)
    return ws.archive.read_bars(intervals=labels).join(touched_buckets(decoded, labels), list(BAR_KEY), "left_semi")


def rebuild_derived_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every derived interval rebuilt from the whole base archive after the landed pages.

    Derived partitions are replaced with the rebuilt bars, not merged with
    what they held.
    """
    labels = _labels(spark, tables_dir)
    ws = Workspace.create(spark, "rebuild")
    ws.archive.write_new(read_stored_bars(spark, tables_dir))
    ws.archive.upsert(decoded_bars(read_table(spark, tables_dir, "kline_pages")))
    derived = resample(ws.archive.read_bars(intervals=["1m"]), labels)
    ws.archive.replace_partitions(derived)
    return ws.archive.read_bars(intervals=labels)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed run: requests, rejected and empty pages, rows received and rows written.

    Rows written are the rows received plus the derived bars of enabled
    targets in the buckets the run's rows touch, counted on the archive
    after every run up to and including it was applied; all runs are worked
    out in one plan.
    """
    labels = _labels(spark, tables_dir)
    classified = classify_pages(read_table(spark, tables_dir, "kline_pages"))
    valid = F.col("reason").isNull()
    per_run = classified.groupBy("batch_seq").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(~valid, 1).otherwise(0)).cast("long").alias("rejected"),
        F.sum(F.when(valid & (F.size("rows") == 0), 1).otherwise(0)).cast("long").alias("empty"),
        F.sum(F.when(valid, F.size("rows")).otherwise(0)).cast("long").alias("rows_received"))
    decoded = decoded_bars(read_table(spark, tables_dir, "kline_pages"))
    derived = derived_bars_per_run(read_stored_bars(spark, tables_dir), decoded, labels)
    return (per_run.join(derived, "batch_seq", "left")
            .select("batch_seq", "requests", "rejected", "empty", "rows_received",
                    (F.col("rows_received") + F.coalesce(F.col("derived"), F.lit(0))).cast("long")
                    .alias("rows_written")))


# Reference SQL (DuckDB) for each job's result, used by the tests.
_BUCKET_CASE = "CASE t.label " + " ".join(
    f"WHEN '{lab}' THEN {bucket_sql(lab, 'x.open_time')}" for lab in ENABLED_LABELS) + " END"

_AFTER_CTE = """after AS (
  SELECT * EXCLUDE (src, batch_seq, landed_at, page_id, position) FROM (
    SELECT s.*, 0 AS src, NULL::BIGINT AS batch_seq, NULL::TIMESTAMPTZ AS landed_at, NULL::BIGINT AS page_id,
      NULL::INTEGER AS position FROM stored s
    UNION ALL BY NAME
    SELECT d.* EXCLUDE (batch_seq, landed_at, page_id, position), 1 AS src, d.batch_seq, d.landed_at,
      d.page_id, d.position FROM decoded d)
  QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time
    ORDER BY src DESC, batch_seq DESC NULLS LAST, landed_at DESC NULLS LAST, page_id DESC NULLS LAST,
      position DESC NULLS LAST) = 1)"""

_TOUCHED_CTE = f"""touched AS (
  SELECT DISTINCT x.symbol, t.label AS "interval", {_BUCKET_CASE} AS open_time
  FROM decoded x JOIN target_intervals t ON t.enabled)"""

_REFRESHED_CTE = f"""derived_all AS ({resample_sql(ENABLED_LABELS, 'after')}),
refreshed AS (SELECT d.* FROM derived_all d JOIN touched t USING (symbol, "interval", open_time))"""

MERGE_SERIES_STATE_SQL = f"""WITH {PAGES_CTE}, {STORED_BARS_CTE}, {_AFTER_CTE}, {_TOUCHED_CTE}, {_REFRESHED_CTE},
ext AS (SELECT symbol || ':' || "interval" AS series_key, symbol, min(open_time) AS oldest,
          max(open_time) AS newest, count(*) AS n FROM decoded GROUP BY symbol, "interval"),
dc AS (SELECT symbol, count(*) AS derived FROM refreshed GROUP BY symbol),
batch AS (SELECT e.*, e.n + coalesce(dc.derived, 0) AS written FROM ext e LEFT JOIN dc USING (symbol))
SELECT coalesce(s.series_key, b.series_key) AS series_key, s.backfill_cursor_ms,
  CASE WHEN b.series_key IS NULL THEN s.first_open_time_ms ELSE least(coalesce(s.first_open_time_ms, b.oldest), b.oldest) END AS first_open_time_ms,
  s.last_repaired_through_ms,
  CASE WHEN b.series_key IS NULL THEN s.last_rows_written ELSE b.written END::BIGINT AS last_rows_written,
  CASE WHEN b.series_key IS NULL THEN s.latest_open_time_ms ELSE greatest(coalesce(s.latest_open_time_ms, 0), b.newest) END AS latest_open_time_ms,
  CASE WHEN b.series_key IS NULL THEN s.updated_at_ms ELSE {DEFAULT_AS_OF_MS} END::BIGINT AS updated_at_ms
FROM series_state s FULL OUTER JOIN batch b USING (series_key)"""

_EXTENT = ('ext AS (SELECT symbol || \':\' || "interval" AS series_key, min(open_time) AS amin, '
           'max(open_time) AS amax FROM candles GROUP BY symbol, "interval")')

RECONCILE_STATE_SQL = f"""WITH {_EXTENT}
SELECT coalesce(s.series_key, e.series_key) AS series_key, s.backfill_cursor_ms,
  CASE WHEN s.first_open_time_ms IS NULL THEN e.amin WHEN e.amin IS NULL THEN s.first_open_time_ms
       ELSE least(s.first_open_time_ms, e.amin) END AS first_open_time_ms,
  s.last_repaired_through_ms, s.last_rows_written,
  CASE WHEN s.latest_open_time_ms IS NULL THEN e.amax WHEN e.amax IS NULL THEN s.latest_open_time_ms
       ELSE greatest(s.latest_open_time_ms, e.amax) END AS latest_open_time_ms,
  s.updated_at_ms
FROM series_state s FULL OUTER JOIN ext e USING (series_key)"""

STATE_DRIFT_SQL = f"""WITH {_EXTENT},
j AS (SELECT coalesce(s.series_key, e.series_key) AS series_key, s.series_key IS NOT NULL AS has_state,
        e.series_key IS NOT NULL AS has_bars, s.latest_open_time_ms AS state_latest_ms, e.amax AS archive_latest_ms
      FROM series_state s FULL OUTER JOIN ext e USING (series_key)),
k AS (SELECT *, CASE WHEN NOT has_state THEN 'no_state' WHEN NOT has_bars THEN 'no_bars'
        WHEN state_latest_ms IS NULL OR state_latest_ms < archive_latest_ms THEN 'behind'
        WHEN state_latest_ms > archive_latest_ms THEN 'ahead' END AS kind FROM j)
SELECT series_key, kind, state_latest_ms, archive_latest_ms FROM k WHERE kind IS NOT NULL"""

PLAN_REPAIR_RANGES_SQL = f"""
SELECT DISTINCT symbol, '1m' AS "interval", {DEFAULT_AS_OF_MS - REPAIR_LOOKBACK_MS}::BIGINT AS start_ms,
  {DEFAULT_AS_OF_MS}::BIGINT AS end_ms, 'repair' AS reason FROM markets WHERE tracked"""

SLICE_RANGES_SQL = f"""WITH {STORED_BARS_CTE}
SELECT * FROM (
  SELECT r.range_id, row_number() OVER (PARTITION BY r.range_id ORDER BY s.open_time)::INTEGER AS rank, s.*,
    r.page_limit
  FROM load_ranges r JOIN stored s ON s.symbol = r.symbol AND s."interval" = r."interval"
    AND s.open_time >= r.start_ms AND (r.end_ms IS NULL OR s.open_time <= r.end_ms))
WHERE rank <= page_limit"""

PAGES_TO_ROLLUPS_SQL = f"""WITH {PAGES_CTE}, base AS (SELECT {BAR_SELECT} FROM upstream),
derived AS ({resample_sql(ENABLED_LABELS, 'base')})
SELECT d.* FROM derived d JOIN target_intervals t ON t.label = d."interval" AND t.enabled"""

REFRESH_DERIVED_SQL = f"""WITH {PAGES_CTE}, {STORED_BARS_CTE}, {_AFTER_CTE}, {_TOUCHED_CTE}, {_REFRESHED_CTE}
SELECT * FROM refreshed"""

REBUILD_DERIVED_ARCHIVE_SQL = f"""WITH {PAGES_CTE}, {STORED_BARS_CTE}, {_AFTER_CTE},
derived AS ({resample_sql(ENABLED_LABELS, 'after')})
SELECT d.* FROM derived d JOIN target_intervals t ON t.label = d."interval" AND t.enabled"""

INITIAL_LOAD_SQL = f"""WITH {PAGES_CTE}, base AS (SELECT {BAR_SELECT} FROM upstream),
derived AS (SELECT d.* FROM ({resample_sql(ENABLED_LABELS, 'base')}) d
            JOIN target_intervals t ON t.label = d."interval" AND t.enabled),
dc AS (SELECT symbol, count(*) AS n FROM derived GROUP BY symbol)
SELECT b.symbol || ':' || b."interval" AS series_key, max(b.open_time) + 1 AS backfill_cursor_ms,
  min(b.open_time) AS first_open_time_ms, NULL::BIGINT AS last_repaired_through_ms,
  (count(*) + coalesce(any_value(dc.n), 0))::BIGINT AS last_rows_written, max(b.open_time) AS latest_open_time_ms,
  {DEFAULT_AS_OF_MS}::BIGINT AS updated_at_ms
FROM base b LEFT JOIN dc USING (symbol) GROUP BY b.symbol, b."interval\""""

RUN_SUMMARY_SQL = f"""WITH {PAGES_CTE}, {STORED_BARS_CTE},
runs AS (SELECT DISTINCT batch_seq AS run FROM kline_pages),
vers AS (
  SELECT r.run, s.*, 0 AS src, NULL::BIGINT AS batch_seq, NULL::TIMESTAMPTZ AS landed_at, NULL::BIGINT AS page_id,
    NULL::INTEGER AS position FROM runs r, stored s
  UNION ALL BY NAME
  SELECT r.run, d.* EXCLUDE (batch_seq, landed_at, page_id, position), 1 AS src, d.batch_seq, d.landed_at,
    d.page_id, d.position FROM runs r JOIN decoded d ON d.batch_seq <= r.run),
after AS (SELECT * FROM vers QUALIFY row_number() OVER (PARTITION BY run, symbol, "interval", open_time
  ORDER BY src DESC, batch_seq DESC NULLS LAST, landed_at DESC NULLS LAST, page_id DESC NULLS LAST,
    position DESC NULLS LAST) = 1),
touched AS (SELECT DISTINCT x.batch_seq AS run, x.symbol, t.label, {_BUCKET_CASE} AS bucket
            FROM decoded x JOIN target_intervals t ON t.enabled),
bucketed AS (SELECT t.run, t.symbol, t.label, t.bucket, x."open", x.high, x.low, x."close"
             FROM after x JOIN touched t ON x.run = t.run AND x.symbol = t.symbol AND x."interval" = '1m'
               AND {_BUCKET_CASE} = t.bucket),
complete AS (SELECT run, count(*) AS derived FROM (
  SELECT run, symbol, label, bucket FROM bucketed GROUP BY ALL
  HAVING count("open") > 0 AND count(high) > 0 AND count(low) > 0 AND count("close") > 0) GROUP BY run),
per_run AS (SELECT batch_seq, count(*) AS requests, count(reason) AS rejected,
  count(*) FILTER (WHERE reason IS NULL AND n_rows = 0) AS empty,
  coalesce(sum(n_rows) FILTER (WHERE reason IS NULL), 0) AS rows_received FROM page_status GROUP BY batch_seq)
SELECT p.batch_seq, p.requests::BIGINT AS requests, p.rejected::BIGINT AS rejected, p.empty::BIGINT AS empty,
  p.rows_received::BIGINT AS rows_received, (p.rows_received + coalesce(c.derived, 0))::BIGINT AS rows_written
FROM per_run p LEFT JOIN complete c ON c.run = p.batch_seq"""
