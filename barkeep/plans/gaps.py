"""Gap jobs: holes in stored series, where backfill starts and known upstream holes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.operators.days import day_summaries, first_gap_by_days
from barkeep.operators.gaps import (bar_counts, coverage, distinct_keys, find_gaps, first_gap, merge_known_gaps,
                                    page_holes)
from barkeep.operators.gap_fill import account_for_gaps, bars_in_gaps
from barkeep.operators.refresh import refresh_archive
from barkeep.operators.series import tracked_only
from barkeep.operators.state import backfill_starts, split_series_key
from barkeep.operators.versions import upstream_view
from barkeep.plans.sqlparts import PAGES_CTE
from barkeep.plans.workspace import Workspace, archive_from_candles, table_once, write_table
from barkeep.schema import BAR_KEY
from barkeep.settings import BASE_INTERVAL, DEFAULT_AS_OF_MS
from barkeep.sources.pages import classify_pages, decoded_bars
from barkeep.sources.tables import collect_enabled_targets, read_stored_bars, read_table


def _keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_keys(read_table(spark, tables_dir, "candles"))


def _stored_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keys with copies left in: a repeated key pairs with itself at
    distance 0, which is never a hole, so gap searches skip the distinct and
    its shuffle."""
    return read_table(spark, tables_dir, "candles").select(*BAR_KEY)


def distinct_open_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct time keys of every stored series."""
    return _keys(spark, tables_dir)


def find_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hole in every stored series."""
    return find_gaps(_stored_keys(spark, tables_dir))


def coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extent, bars, holes, missing bars and longest hole per stored series."""
    return coverage(_stored_keys(spark, tables_dir))


def first_gap_start(spark: SparkSession, tables_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """First missing time of each state series between its first known bar and the clock."""
    state = split_series_key(read_table(spark, tables_dir, "series_state")).where(
        F.col("first_open_time_ms").isNotNull())
    bounds = state.select("series_key", "symbol", "interval", F.col("first_open_time_ms").alias("lower"),
                          F.lit(as_of_ms).cast("long").alias("upper"))
    return first_gap(_stored_keys(spark, tables_dir), bounds).select("series_key", "symbol", "interval", "gap_start_ms")


def backfill_start(spark: SparkSession, tables_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Start of each tracked series' next backfill load: the cursor or an earlier hole."""
    keys = _stored_keys(spark, tables_dir)
    return backfill_starts(lambda bounds: first_gap(keys, bounds), read_table(spark, tables_dir, "series_state"),
                           read_table(spark, tables_dir, "markets"), as_of_ms)


def backfill_start_skip_known_gaps(spark: SparkSession, tables_dir: str,
                                   as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Backfill starts where holes known to be missing upstream do not pin the start.

    Works on an archive with daily summaries, as the scheduled update does.
    """
    ws = Workspace.create(spark, "backfill-start")
    stored = read_stored_bars(spark, tables_dir)
    ws.archive.write_new(stored.unionByName(day_summaries(stored), allowMissingColumns=True))
    known = read_table(spark, tables_dir, "known_gaps")
    return backfill_starts(lambda bounds: first_gap_by_days(ws.archive, bounds, known), read_table(spark, tables_dir, "series_state"),
                           read_table(spark, tables_dir, "markets"), as_of_ms)


def record_known_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known-holes list updated from holes inside landed pages, as a new table version."""
    holes = page_holes(classify_pages(read_table(spark, tables_dir, "kline_pages")))
    merged = merge_known_gaps(read_table(spark, tables_dir, "known_gaps"), holes)
    ws = Workspace.create(spark, "known-gaps")
    return write_table(merged, ws.path("known_gaps"))


def fill_archive_gaps(ws: Workspace, pages: DataFrame, markets: DataFrame, known_gaps: DataFrame, labels) -> DataFrame:
    """Add what landed ``pages`` have for the holes of tracked markets; returns the account of every hole.

    Stored bars stay as they are. Derived bars of touched buckets are refreshed, and the
    known gaps, with those that the pages show, are written to ``known_gaps`` in the workspace.
    """
    known = table_once(ws.spark, ws.path("known_gaps"), lambda: merge_known_gaps(known_gaps, page_holes(classify_pages(pages))))
    keys = tracked_only(ws.archive.read_bars(intervals=[BASE_INTERVAL]).select(*BAR_KEY), markets)
    gaps = table_once(ws.spark, ws.path("gaps"), lambda: find_gaps(keys))
    added = table_once(ws.spark, ws.path("added_bars"), lambda: bars_in_gaps(gaps, upstream_view(decoded_bars(pages))))
    ws.archive.upsert(added)
    refresh_archive(ws.archive, added, labels)
    return write_table(account_for_gaps(gaps, added, known), ws.path("filled_gaps"))


def fill_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill every hole of every tracked market's history at once, and tell what stays missing and why."""
    labels = collect_enabled_targets(read_table(spark, tables_dir, "target_intervals"))
    ws = archive_from_candles(spark, tables_dir, "fill-gaps")
    return fill_archive_gaps(ws, read_table(spark, tables_dir, "kline_pages"), read_table(spark, tables_dir, "markets"),
                             read_table(spark, tables_dir, "known_gaps"), labels)


def approx_distinct_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bars per stored series, for coverage monitoring at scale.

    The counts are exact: a day's minutes fit in a few bit sets, which are as cheap to
    merge as a sketch.
    """
    counts = bar_counts(_stored_keys(spark, tables_dir))
    return counts.select("symbol", "interval", F.col("bars").cast("double").alias("approx_bars"))


# Reference SQL (DuckDB) for each job's result, used by the tests.
_KEYS = 'keys AS (SELECT DISTINCT symbol, "interval", open_time FROM candles)'

DISTINCT_OPEN_TIMES_SQL = f"WITH {_KEYS} SELECT * FROM keys"

FIND_GAPS_SQL = f"""WITH {_KEYS},
w AS (SELECT *, lag(open_time) OVER (PARTITION BY symbol, "interval" ORDER BY open_time) AS prev FROM keys)
SELECT symbol, "interval", prev + 60000 AS gap_start, open_time AS next_open_time,
  (ceil((open_time - prev) / 60000.0) - 1)::BIGINT AS missing_bars
FROM w WHERE open_time - prev > 60000"""

COVERAGE_REPORT_SQL = f"""WITH {_KEYS},
w AS (SELECT *, lag(open_time) OVER (PARTITION BY symbol, "interval" ORDER BY open_time) AS prev FROM keys),
g AS (SELECT *, CASE WHEN open_time - prev > 60000 THEN (ceil((open_time - prev) / 60000.0) - 1)::BIGINT END AS miss FROM w)
SELECT symbol, "interval", min(open_time) AS first_open_time, max(open_time) AS last_open_time,
  count(*)::BIGINT AS bars, count(miss)::BIGINT AS gaps, coalesce(sum(miss), 0)::BIGINT AS missing_bars,
  coalesce(max(miss), 0)::BIGINT AS longest_gap_bars
FROM g GROUP BY symbol, "interval\""""


def _first_gap_sql(bounds: str, keys: str = "keys") -> str:
    """Rules of the first gap over relation ``bounds`` (id, symbol, interval, lower, upper)."""
    return f"""
k AS (SELECT b.id, k.open_time FROM {bounds} b JOIN {keys} k USING (symbol, "interval")
      WHERE k.open_time BETWEEN b.lower AND b.upper),
p AS (SELECT id, open_time, lag(open_time) OVER (PARTITION BY id ORDER BY open_time) AS prev FROM k),
agg AS (SELECT id, min(open_time) AS first_key, max(open_time) AS last_key,
        min(CASE WHEN open_time - prev > 60000 THEN prev END) AS hole FROM p GROUP BY id),
gap AS (SELECT b.id, CASE WHEN a.first_key IS NULL OR a.first_key > b.lower THEN b.lower
                          WHEN a.hole IS NOT NULL THEN a.hole + 60000 ELSE a.last_key + 60000 END AS gap_start_ms
        FROM {bounds} b LEFT JOIN agg a USING (id))"""


FIRST_GAP_START_SQL = f"""WITH {_KEYS},
st AS (SELECT series_key AS id, series_key, regexp_extract(series_key, '^(.*):([^:]*)$', 1) AS symbol,
         regexp_extract(series_key, '^(.*):([^:]*)$', 2) AS "interval", first_open_time_ms AS lower,
         {DEFAULT_AS_OF_MS} AS upper
       FROM series_state WHERE first_open_time_ms IS NOT NULL),
{_first_gap_sql("st")}
SELECT st.series_key, st.symbol, st."interval", gap.gap_start_ms FROM st JOIN gap USING (id)"""

_BACKFILL_SERIES = f"""
tr AS (SELECT DISTINCT symbol, '1m' AS "interval" FROM markets WHERE tracked),
j AS (SELECT tr.symbol || ':1m' AS id, tr.symbol, tr."interval", coalesce(s.backfill_cursor_ms, 0) AS cursor_ms,
        s.first_open_time_ms FROM tr LEFT JOIN series_state s ON s.series_key = tr.symbol || ':1m'),
bnd AS (SELECT id, symbol, "interval", coalesce(first_open_time_ms, cursor_ms) AS lower,
          {DEFAULT_AS_OF_MS} AS upper FROM j WHERE cursor_ms <> 0)"""

_BACKFILL_SELECT = """
SELECT j.symbol, j."interval", j.cursor_ms::BIGINT AS cursor_ms,
  CASE WHEN j.cursor_ms <> 0 THEN gap.gap_start_ms END AS gap_start_ms,
  (CASE WHEN j.cursor_ms = 0 THEN 0 ELSE least(j.cursor_ms, gap.gap_start_ms) END)::BIGINT AS start_ms
FROM j LEFT JOIN gap USING (id)"""

BACKFILL_START_SQL = f"WITH {_KEYS}, {_BACKFILL_SERIES}, {_first_gap_sql('bnd')} {_BACKFILL_SELECT}"

BACKFILL_START_SKIP_KNOWN_GAPS_SQL = f"""WITH {_KEYS}, {_BACKFILL_SERIES},
known AS (SELECT DISTINCT symbol, "interval",
            unnest(range(((gap_start_ms + 59999) // 60000) * 60000, gap_end_ms, 60000)) AS open_time
          FROM known_gaps),
allkeys AS (SELECT * FROM keys UNION SELECT * FROM known),
{_first_gap_sql('bnd', 'allkeys')} {_BACKFILL_SELECT}"""

RECORD_KNOWN_GAPS_SQL = f"""WITH {PAGES_CTE},
holes AS (
  SELECT symbol, "interval", prev + 60000 AS gap_start_ms, open_time AS gap_end_ms, landed_at AS noted_at
  FROM (SELECT *, lag(open_time) OVER (PARTITION BY page_id ORDER BY position) AS prev FROM decoded)
  WHERE open_time - prev > 60000)
SELECT symbol, "interval", gap_start_ms, gap_end_ms, min(noted_at) AS noted_at
FROM (SELECT * FROM holes UNION ALL SELECT symbol, "interval", gap_start_ms, gap_end_ms, noted_at FROM known_gaps)
GROUP BY ALL"""


# Every missing minute by itself: is it filled, listed as lacking upstream, or neither?
FILL_GAPS_SQL = f"""WITH {PAGES_CTE}, {_KEYS},
w AS (SELECT *, lag(open_time) OVER (PARTITION BY symbol, "interval" ORDER BY open_time) AS prev FROM keys
      WHERE symbol IN (SELECT symbol FROM markets WHERE tracked)),
holes AS (SELECT symbol, "interval", prev, open_time AS next_open_time FROM w WHERE open_time - prev > 60000),
minutes AS (SELECT *, unnest(range((prev // 60000 + 1) * 60000, next_open_time, 60000)) AS t FROM holes),
page_gaps AS (SELECT symbol, "interval", prev + 60000 AS gap_start_ms, open_time AS gap_end_ms
  FROM (SELECT *, lag(open_time) OVER (PARTITION BY page_id ORDER BY position) AS prev FROM decoded) WHERE open_time - prev > 60000
  UNION SELECT symbol, "interval", gap_start_ms, gap_end_ms FROM known_gaps),
listed AS (SELECT DISTINCT m.symbol, m."interval", m.t FROM minutes m JOIN page_gaps k
  ON k.symbol = m.symbol AND k."interval" = m."interval" AND m.t >= k.gap_start_ms AND m.t < k.gap_end_ms)
SELECT m.symbol, m."interval", m.prev + 60000 AS gap_start, m.next_open_time, count(m.t) AS missing_minutes,
  count(u.open_time) AS filled, count(l.t) FILTER (WHERE u.open_time IS NULL) AS upstream_lacks,
  count(m.t) FILTER (WHERE u.open_time IS NULL AND l.t IS NULL) AS unfetched
FROM (SELECT h.*, m.t FROM holes h LEFT JOIN minutes m USING (symbol, "interval", prev, next_open_time)) m
LEFT JOIN upstream u ON u.symbol = m.symbol AND u."interval" = m."interval" AND u.open_time = m.t
LEFT JOIN listed l ON l.symbol = m.symbol AND l."interval" = m."interval" AND l.t = m.t
GROUP BY ALL"""
