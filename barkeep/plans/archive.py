"""Archive jobs: partitioned writes, year scans, upserts and stored-bar views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.operators.series import (in_time_range, in_years, interval_labels, latest_bars, partition_stats,
                                      time_columns, tracked_only, with_sequence)
from barkeep.plans.sqlparts import BAR_SELECT, PAGES_CTE, STORED_BARS_CTE, year_sql
from barkeep.plans.workspace import Workspace, archive_from_candles
from barkeep.schema import BAR_KEY
from barkeep.sources.pages import decoded_bars, rejected_pages
from barkeep.sources.tables import nan_to_null, read_stored_bars, read_table

# Years read by the year scan, and the bounds of the time-range filter
# (2025-01-01 00:00 and 2025-12-31 23:59 UTC, both inclusive).
SCAN_YEARS = (2024, 2025, 2026)
RANGE_LOWER_MS = 1_735_689_600_000
RANGE_UPPER_MS = 1_767_225_540_000


def write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write stored bars as a new partitioned archive and return what reads back."""
    ws = Workspace.create(spark, "write-partitioned")
    ws.archive.write_new(read_stored_bars(spark, tables_dir))
    return ws.archive.read()


def scan_years(spark: SparkSession, tables_dir: str, years=SCAN_YEARS) -> DataFrame:
    """Stored bars of the chosen UTC years, one per key, ordered by series and time."""
    bars = in_years(read_stored_bars(spark, tables_dir), years)
    return bars.orderBy(*BAR_KEY)


def scan_open_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the key columns of every stored row; the scan reads nothing else."""
    return read_table(spark, tables_dir, "candles").select(*BAR_KEY)


def filter_time_range(spark: SparkSession, tables_dir: str,
                      lower_ms: int = RANGE_LOWER_MS, upper_ms: int = RANGE_UPPER_MS) -> DataFrame:
    """Stored rows (copies kept, values as stored) within inclusive bounds."""
    return in_time_range(read_table(spark, tables_dir, "candles"), lower_ms, upper_ms)


def order_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series' bars in time order with their 1-based position."""
    return with_sequence(read_stored_bars(spark, tables_dir)).orderBy(*BAR_KEY)


def select_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of tracked markets only."""
    return tracked_only(read_table(spark, tables_dir, "candles"), read_table(spark, tables_dir, "markets"))


def latest_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest stored bar of every series; copies of it are alike, so none are collapsed first."""
    return latest_bars(nan_to_null(read_table(spark, tables_dir, "candles")))


def archive_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct keys, extent and rows with missing measures per archive partition."""
    return partition_stats(read_table(spark, tables_dir, "candles"))


def time_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC timestamp, date and year columns of every stored bar."""
    return time_columns(read_stored_bars(spark, tables_dir))


def interval_width_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed width of every interval label in use."""
    return interval_labels(read_table(spark, tables_dir, "candles"),
                           read_table(spark, tables_dir, "target_intervals"))


def upsert_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every valid landed bar into the archive; counts per touched partition."""
    ws = archive_from_candles(spark, tables_dir, "upsert")
    stats = ws.archive.upsert(decoded_bars(read_table(spark, tables_dir, "kline_pages")), with_stats=True)
    return stats.drop("rows_new")


def ingest_pages(spark: SparkSession, ws: Workspace, pages: DataFrame) -> DataFrame:
    """Quarantine bad pages, upsert the rest into the workspace archive and report
    rows submitted per series. Returns the per-partition upsert counts."""
    rejected_pages(pages).write.mode("append").parquet(ws.path("quarantine"))
    stats = ws.archive.upsert(decoded_bars(pages), with_stats=True)
    report = stats.groupBy("symbol", "interval").agg(F.sum("rows_submitted").alias("rows_submitted"))
    report.write.mode("append").parquet(ws.path("ingest_report"))
    return stats


def ingest_landed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive after loading every valid landed page with last-write-wins upsert."""
    ws = archive_from_candles(spark, tables_dir, "ingest")
    ingest_pages(spark, ws, read_table(spark, tables_dir, "kline_pages"))
    return ws.archive.read_bars()


# Reference SQL (DuckDB) for each job's result, used by the tests.
WRITE_PARTITIONED_SQL = f"WITH {STORED_BARS_CTE} SELECT {BAR_SELECT}, {year_sql()} AS year FROM stored"

SCAN_YEARS_SQL = (f"WITH {STORED_BARS_CTE} SELECT {BAR_SELECT} FROM stored "
                  f"WHERE {year_sql()} IN (2024, 2025, 2026)")

SCAN_OPEN_TIMES_SQL = 'SELECT symbol, "interval", open_time FROM candles'

FILTER_TIME_RANGE_SQL = (f"SELECT {BAR_SELECT} FROM candles "
                         f"WHERE open_time BETWEEN {RANGE_LOWER_MS} AND {RANGE_UPPER_MS}")

ORDER_BARS_SQL = (f"WITH {STORED_BARS_CTE} SELECT {BAR_SELECT}, row_number() OVER "
                  '(PARTITION BY symbol, "interval" ORDER BY open_time) AS seq FROM stored')

SELECT_UNIVERSE_SQL = (f"SELECT {BAR_SELECT} FROM candles WHERE symbol IN "
                       "(SELECT symbol FROM markets WHERE tracked)")

LATEST_BARS_SQL = (f"WITH {STORED_BARS_CTE} SELECT {BAR_SELECT} FROM stored "
                   'QUALIFY row_number() OVER (PARTITION BY symbol, "interval" ORDER BY open_time DESC) = 1')

ARCHIVE_PARTITION_STATS_SQL = f"""
SELECT symbol, "interval", {year_sql()} AS year, count(*) AS rows, count(DISTINCT open_time) AS distinct_keys,
  min(open_time) AS first_open_time, max(open_time) AS last_open_time,
  sum(CASE WHEN "open" IS NULL OR isnan("open") OR high IS NULL OR isnan(high) OR low IS NULL OR isnan(low)
    OR "close" IS NULL OR isnan("close") OR volume IS NULL OR isnan(volume)
    OR quote_asset_volume IS NULL OR isnan(quote_asset_volume)
    OR taker_buy_base_asset_volume IS NULL OR isnan(taker_buy_base_asset_volume)
    OR taker_buy_quote_asset_volume IS NULL OR isnan(taker_buy_quote_asset_volume) THEN 1 ELSE 0 END)::BIGINT
    AS null_measure_rows
FROM candles GROUP BY ALL"""

TIME_COLUMNS_SQL = f"""WITH {STORED_BARS_CTE}
SELECT symbol, "interval", open_time, make_timestamp(open_time * 1000) AS open_ts,
  make_timestamp(close_time * 1000) AS close_ts, CAST(make_timestamp(open_time * 1000) AS DATE) AS day,
  {year_sql()} AS year FROM stored"""

INTERVAL_WIDTH_SQL = """
WITH widths(label, width_ms) AS (VALUES ('1s', 1000), ('1m', 60000), ('3m', 180000), ('5m', 300000),
  ('10m', 600000), ('15m', 900000), ('30m', 1800000), ('1h', 3600000), ('2h', 7200000),
  ('4h', 14400000), ('6h', 21600000), ('8h', 28800000), ('12h', 43200000), ('1d', 86400000),
  ('3d', 259200000), ('1w', 604800000)),
labels AS (SELECT DISTINCT "interval" AS label FROM candles UNION SELECT label FROM target_intervals)
SELECT l.label, w.width_ms::BIGINT AS width_ms, w.width_ms IS NOT NULL AS fixed_width
FROM labels l LEFT JOIN widths w USING (label)"""

UPSERT_ARCHIVE_SQL = f"""WITH {PAGES_CTE}, {STORED_BARS_CTE},
batch AS (SELECT symbol, "interval", {year_sql()} AS year, open_time FROM decoded),
submitted AS (SELECT symbol, "interval", year, count(*) AS rows_submitted FROM batch GROUP BY ALL),
replaced AS (SELECT b.symbol, b."interval", b.year, count(*) AS rows_replaced
  FROM (SELECT DISTINCT * FROM batch) b JOIN stored s USING (symbol, "interval", open_time) GROUP BY ALL),
merged AS (SELECT symbol, "interval", open_time FROM stored UNION SELECT symbol, "interval", open_time FROM batch),
after AS (SELECT symbol, "interval", {year_sql()} AS year, count(*) AS rows_after FROM merged GROUP BY ALL)
SELECT s.symbol, s."interval", s.year, s.rows_submitted::BIGINT AS rows_submitted,
  coalesce(r.rows_replaced, 0)::BIGINT AS rows_replaced, a.rows_after::BIGINT AS rows_after
FROM submitted s LEFT JOIN replaced r USING (symbol, "interval", year) JOIN after a USING (symbol, "interval", year)"""

INGEST_LANDED_PAGES_SQL = f"""WITH {PAGES_CTE}, {STORED_BARS_CTE}
SELECT {BAR_SELECT} FROM upstream
UNION ALL
SELECT {BAR_SELECT} FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM upstream u WHERE u.symbol = s.symbol AND u."interval" = s."interval" AND u.open_time = s.open_time)"""
