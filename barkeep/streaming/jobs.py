"""Streaming jobs over the landed-pages table.

Each job streams ``kline_pages`` from the tables folder with the file source
and applies every micro-batch with :class:`ArchiveStream`. In production the
same jobs point ``page_stream`` at the landing folder pages arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barkeep.operators.resample import check_targets
from barkeep.plans.workspace import Workspace, with_rollups
from barkeep.schema import STATE_SCHEMA
from barkeep.settings import DEFAULT_AS_OF_MS
from barkeep.sources.tables import collect_enabled_targets, read_stored_bars, read_table
from barkeep.streaming import versions
from barkeep.streaming.archive_stream import GAPS_SCHEMA, ArchiveStream, page_stream
from barkeep.sources.pages import decode_pages
from barkeep.plans.sqlparts import BAR_SELECT, PAGES_CTE, STORED_BARS_CTE, resample_sql



def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed pages as a stream, whether the table is one file or a folder of part files.

    Given a pattern, the file source takes whatever it matches; given a plain path it
    would insist on a folder. The pattern matches this one name only.
    """
    return page_stream(spark, f"{tables_dir.rstrip('/')}/kline_pages.parque[t]")


def stream_update(spark: SparkSession, tables_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """The base archive after streaming every landed page into it.

    Per micro-batch: quarantine, base upsert, refresh of touched derived
    buckets for the enabled targets, and a new series-state version.
    """
    labels = check_targets(collect_enabled_targets(read_table(spark, tables_dir, "target_intervals")))
    ws = Workspace.create(spark, "stream-update")
    stored = read_stored_bars(spark, tables_dir)
    ws.archive.write_new(with_rollups(stored, labels))
    job = ArchiveStream(spark, ws.root, ws.archive, labels=labels, as_of_ms=as_of_ms, keep_state=True)
    job.start_state(read_table(spark, tables_dir, "series_state"))
    job.run(_stream(spark, tables_dir))
    return ws.archive.read_bars(intervals=["1m"])


def stream_decode_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded rows of every valid page, appended exactly once per page."""
    ws = Workspace.create(spark, "stream-decode")
    job = ArchiveStream(spark, ws.root, ws.archive, keep_decoded=True)
    job.run(_stream(spark, tables_dir))
    schema = decode_pages(read_table(spark, tables_dir, "kline_pages")).drop("batch_seq", "landed_at").schema
    return versions.read_all_epochs(spark, job.decoded_root, schema)


def stream_hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly bars kept current while pages stream in; touched hours are recomputed."""
    ws = Workspace.create(spark, "stream-hourly")
    stored = read_stored_bars(spark, tables_dir)
    ws.archive.write_new(with_rollups(stored, ["1h"]))
    job = ArchiveStream(spark, ws.root, ws.archive, labels=["1h"])
    job.run(_stream(spark, tables_dir))
    return ws.archive.read_bars(intervals=["1h"])


def stream_series_state(spark: SparkSession, tables_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Series state maintained from the page stream, one version per micro-batch."""
    labels = check_targets(collect_enabled_targets(read_table(spark, tables_dir, "target_intervals")))
    ws = Workspace.create(spark, "stream-state")
    job = ArchiveStream(spark, ws.root, ws.archive, labels=labels, as_of_ms=as_of_ms, keep_state=True)
    job.start_state(read_table(spark, tables_dir, "series_state"))
    job.run(_stream(spark, tables_dir))
    state = versions.read_latest(spark, job.state_root, STATE_SCHEMA)
    return state.select("series_key", "first_open_time_ms", "latest_open_time_ms", "backfill_cursor_ms",
                        "last_rows_written")


def stream_gap_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes of every series, refreshed for the series each micro-batch touches."""
    ws = Workspace.create(spark, "stream-gaps")
    ws.archive.write_new(read_stored_bars(spark, tables_dir))
    job = ArchiveStream(spark, ws.root, ws.archive, keep_gaps=True)
    job.start_gaps()
    job.run(_stream(spark, tables_dir))
    return versions.read_latest(spark, job.gaps_root, GAPS_SCHEMA)


# Reference SQL (DuckDB) for each job's final result, used by the tests.
_AFTER = """after AS (
  SELECT * EXCLUDE (src, batch_seq, landed_at, page_id, position) FROM (
    SELECT s.*, 0 AS src, NULL::BIGINT AS batch_seq, NULL::TIMESTAMPTZ AS landed_at, NULL::BIGINT AS page_id,
      NULL::INTEGER AS position FROM stored s
    UNION ALL BY NAME
    SELECT d.* EXCLUDE (batch_seq, landed_at, page_id, position), 1 AS src, d.batch_seq, d.landed_at,
      d.page_id, d.position FROM decoded d)
  QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time
    ORDER BY src DESC, batch_seq DESC NULLS LAST, landed_at DESC NULLS LAST, page_id DESC NULLS LAST,
      position DESC NULLS LAST) = 1)"""

STREAM_UPDATE_SQL = f"""WITH {PAGES_CTE}, {STORED_BARS_CTE}, {_AFTER} SELECT {BAR_SELECT} FROM after"""

STREAM_DECODE_PAGES_SQL = f"""WITH {PAGES_CTE}
SELECT page_id, position, symbol, "interval", open_time, "open", high, low, "close", volume, close_time,
  quote_asset_volume, number_of_trades, taker_buy_base_asset_volume, taker_buy_quote_asset_volume
FROM decoded"""

STREAM_HOURLY_BARS_SQL = f"""WITH {PAGES_CTE}, {STORED_BARS_CTE}, {_AFTER} {resample_sql(['1h'], 'after')}"""

STREAM_SERIES_STATE_SQL = f"""WITH {PAGES_CTE},
ext AS (SELECT symbol || ':' || "interval" AS series_key, min(open_time) AS oldest, max(open_time) AS newest
        FROM decoded GROUP BY symbol, "interval")
SELECT coalesce(s.series_key, e.series_key) AS series_key,
  CASE WHEN e.series_key IS NULL THEN s.first_open_time_ms
       ELSE least(coalesce(s.first_open_time_ms, e.oldest), e.oldest) END AS first_open_time_ms,
  CASE WHEN e.series_key IS NULL THEN s.latest_open_time_ms
       ELSE greatest(coalesce(s.latest_open_time_ms, 0), e.newest) END AS latest_open_time_ms,
  s.backfill_cursor_ms
FROM series_state s FULL OUTER JOIN ext e USING (series_key)"""

STREAM_GAP_MONITOR_SQL = f"""WITH {PAGES_CTE}, {STORED_BARS_CTE}, {_AFTER},
w AS (SELECT symbol, "interval", open_time,
        lag(open_time) OVER (PARTITION BY symbol, "interval" ORDER BY open_time) AS prev FROM after)
SELECT symbol, "interval", prev + 60000 AS gap_start, open_time AS next_open_time,
  (ceil((open_time - prev) / 60000.0) - 1)::BIGINT AS missing_bars
FROM w WHERE open_time - prev > 60000"""
