"""Jobs over landed pages: scanning, validation, decoding and versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.functions.time import DERIVED_LABELS
from barkeep.operators.batches import affected_base_rows, batch_extent, touched_buckets, touched_years
from barkeep.operators.versions import corrections, replayed_pages, union_versions, upstream_view
from barkeep.plans.sqlparts import BAR_SELECT, PAGES_CTE, STORED_BARS_CTE, bucket_sql, measure_sql, year_sql
from barkeep.plans.workspace import Workspace, write_table
from barkeep.sources.pages import (decode_pages, decoded_bars, failed_integer_pages, lenient_measures,
                                   payload_rows, rejected_pages, strict_integer_rows)
from barkeep.sources.tables import collect_enabled_targets, nan_to_null, read_stored_bars, read_table


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kline_pages")


def scan_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per positional row of every array-of-arrays payload, as text.

    Pages that are not arrays of arrays are written to a rejected list.
    """
    pages = _pages(spark, tables_dir)
    ws = Workspace.create(spark, "scan-payloads")
    (rejected_pages(pages).where(F.col("reason") != "bad_integer")
     .write.parquet(ws.path("rejected")))
    return payload_rows(pages)


def decode_klines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed 13-column bars of every loadable page, with page and position."""
    return decode_pages(_pages(spark, tables_dir)).drop("batch_seq", "landed_at")


def coerce_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight measures of every payload row, bad text read as NULL."""
    return lenient_measures(_pages(spark, tables_dir))


def strict_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both times and the trade count of rows of pages whose integers are all good.

    Failed pages, with their first bad row, are written to a report table.
    """
    pages = _pages(spark, tables_dir)
    ws = Workspace.create(spark, "strict-integers")
    failed_integer_pages(pages).write.parquet(ws.path("failed_pages"))
    return strict_integer_rows(pages)


def quarantine_bad_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page that cannot be loaded, with its reason, as a quarantine table."""
    ws = Workspace.create(spark, "quarantine")
    return write_table(rejected_pages(_pages(spark, tables_dir)), ws.path("quarantine"))


def duplicate_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of landed pages with byte-identical payloads."""
    return replayed_pages(_pages(spark, tables_dir))


def dedup_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning landed version of every bar: the upstream view of each series."""
    return upstream_view(decoded_bars(_pages(spark, tables_dir)))


def detect_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning landed bars that are new to the archive or differ from the stored row."""
    upstream = upstream_view(decoded_bars(_pages(spark, tables_dir)))
    return corrections(read_stored_bars(spark, tables_dir), upstream)


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows (copies kept) and decoded landed rows in one table."""
    stored = nan_to_null(read_table(spark, tables_dir, "candles"))
    return union_versions(stored, decoded_bars(_pages(spark, tables_dir)))


def batch_extent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oldest key, newest key and rows per series of the landed batch."""
    return batch_extent(decoded_bars(_pages(spark, tables_dir)))


def touched_years_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC years each series of the landed batch touches."""
    return touched_years(decoded_bars(_pages(spark, tables_dir)))


def touched_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived buckets of every enabled target that the landed batch touches; labels that can't be derived have none."""
    labels = [label for label in collect_enabled_targets(read_table(spark, tables_dir, "target_intervals")) if label in DERIVED_LABELS]
    return touched_buckets(decoded_bars(_pages(spark, tables_dir)), labels)


def affected_base_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored base bars the landed batch forces to be re-read."""
    return affected_base_rows(read_stored_bars(spark, tables_dir), decoded_bars(_pages(spark, tables_dir)))


# Reference SQL (DuckDB) for each job's result, used by the tests.
DECODE_KLINES_SQL = f"""WITH {PAGES_CTE}
SELECT page_id, position, symbol, "interval", open_time, "open", high, low, "close", volume, close_time,
  quote_asset_volume, number_of_trades, taker_buy_base_asset_volume, taker_buy_quote_asset_volume
FROM decoded"""

QUARANTINE_SQL = f"""WITH {PAGES_CTE}
SELECT page_id, symbol, "interval", batch_seq, landed_at, reason, code,
  CASE WHEN reason = 'bad_integer' THEN first_bad END AS bad_position
FROM page_status WHERE reason IS NOT NULL"""

COERCE_MEASURES_SQL = f"""WITH {PAGES_CTE}
SELECT pr.page_id, pr.position,
  {measure_sql(1, 'open')}, {measure_sql(2, 'high')}, {measure_sql(3, 'low')}, {measure_sql(4, 'close')},
  {measure_sql(5, 'volume')}, {measure_sql(7, 'quote_asset_volume')},
  {measure_sql(9, 'taker_buy_base_asset_volume')}, {measure_sql(10, 'taker_buy_quote_asset_volume')}
FROM payload_rows pr JOIN page_status s USING (page_id)
WHERE s.reason IS NULL OR s.reason = 'bad_integer'"""

STRICT_INTEGERS_SQL = f"""WITH {PAGES_CTE}
SELECT page_id, position, open_time, close_time, number_of_trades FROM decoded"""

DEDUP_KEEP_LAST_SQL = f"""WITH {PAGES_CTE}
SELECT {BAR_SELECT}, page_id, batch_seq FROM upstream"""

DETECT_CORRECTIONS_SQL = f"""WITH {PAGES_CTE}, {STORED_BARS_CTE},
cmp AS (
  SELECT u.symbol, u."interval", u.open_time, s.open_time IS NULL AS is_new,
    list_filter([
      CASE WHEN u."open" IS DISTINCT FROM s."open" THEN 'open' END,
      CASE WHEN u.high IS DISTINCT FROM s.high THEN 'high' END,
      CASE WHEN u.low IS DISTINCT FROM s.low THEN 'low' END,
      CASE WHEN u."close" IS DISTINCT FROM s."close" THEN 'close' END,
      CASE WHEN u.volume IS DISTINCT FROM s.volume THEN 'volume' END,
      CASE WHEN u.close_time IS DISTINCT FROM s.close_time THEN 'close_time' END,
      CASE WHEN u.quote_asset_volume IS DISTINCT FROM s.quote_asset_volume THEN 'quote_asset_volume' END,
      CASE WHEN u.number_of_trades IS DISTINCT FROM s.number_of_trades THEN 'number_of_trades' END,
      CASE WHEN u.taker_buy_base_asset_volume IS DISTINCT FROM s.taker_buy_base_asset_volume THEN 'taker_buy_base_asset_volume' END,
      CASE WHEN u.taker_buy_quote_asset_volume IS DISTINCT FROM s.taker_buy_quote_asset_volume THEN 'taker_buy_quote_asset_volume' END
    ], lambda x: x IS NOT NULL) AS diffs
  FROM upstream u LEFT JOIN stored s USING (symbol, "interval", open_time))
SELECT symbol, "interval", open_time, CASE WHEN is_new THEN 'new' ELSE 'changed' END AS kind,
  CASE WHEN is_new THEN []::VARCHAR[] ELSE diffs END AS changed_columns
FROM cmp WHERE is_new OR len(diffs) > 0"""

DUPLICATE_PAGES_SQL = """
SELECT symbol, "interval", min(page_id) AS first_page_id, count(*)::BIGINT AS copies,
  list_sort(list(page_id)) AS page_ids
FROM kline_pages WHERE payload IS NOT NULL
GROUP BY symbol, "interval", payload HAVING count(*) > 1"""

BATCH_EXTENT_SQL = f"""WITH {PAGES_CTE}
SELECT symbol, "interval", min(open_time) AS oldest_open_time, max(open_time) AS newest_open_time,
  count(*)::BIGINT AS rows FROM decoded GROUP BY symbol, "interval\""""

TOUCHED_YEARS_SQL = f"""WITH {PAGES_CTE}
SELECT DISTINCT symbol, "interval", {year_sql()} AS year FROM decoded"""

TOUCHED_BUCKETS_SQL = f"""WITH {PAGES_CTE}
SELECT DISTINCT d.symbol, t.label AS "interval",
  CASE t.label {" ".join(f"WHEN '{lab}' THEN {bucket_sql(lab, 'd.open_time')}" for lab in ("5m", "10m", "30m", "1h", "1d", "1w", "1mo", "1yr"))} END AS open_time
FROM decoded d JOIN target_intervals t ON t.enabled"""

AFFECTED_BASE_ROWS_SQL = f"""WITH {PAGES_CTE}, {STORED_BARS_CTE},
years AS (SELECT DISTINCT symbol, "interval", {year_sql()} + o AS year FROM decoded, (VALUES (-1), (0), (1)) v(o))
SELECT {BAR_SELECT} FROM stored s
WHERE EXISTS (SELECT 1 FROM years y WHERE y.symbol = s.symbol AND y."interval" = s."interval"
  AND y.year = {year_sql('s.open_time')})"""

UNION_BATCHES_SQL = f"""WITH {PAGES_CTE}
SELECT symbol, "interval", open_time,
  CASE WHEN isnan("open") THEN NULL ELSE "open" END AS "open",
  CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
  CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
  CASE WHEN isnan("close") THEN NULL ELSE "close" END AS "close",
  CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume, close_time,
  CASE WHEN isnan(quote_asset_volume) THEN NULL ELSE quote_asset_volume END AS quote_asset_volume,
  number_of_trades,
  CASE WHEN isnan(taker_buy_base_asset_volume) THEN NULL ELSE taker_buy_base_asset_volume END AS taker_buy_base_asset_volume,
  CASE WHEN isnan(taker_buy_quote_asset_volume) THEN NULL ELSE taker_buy_quote_asset_volume END AS taker_buy_quote_asset_volume,
  'stored' AS source, NULL::BIGINT AS page_id, NULL::INTEGER AS position, NULL::BIGINT AS batch_seq,
  NULL::TIMESTAMPTZ AS landed_at
FROM candles
UNION ALL
SELECT {BAR_SELECT}, 'incoming', page_id, position, batch_seq, landed_at FROM decoded"""

SCAN_PAYLOADS_SQL = f"""WITH {PAGES_CTE}
SELECT s.page_id, s.symbol, s."interval", s.batch_seq, s.landed_at, pr.position,
  list_transform(range(json_array_length(pr.r)::BIGINT), lambda i: pr.r->>(i::INTEGER)) AS fields
FROM page_status s JOIN payload_rows pr USING (page_id)
WHERE s.reason IS NULL OR s.reason = 'bad_integer'"""
