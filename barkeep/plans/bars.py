"""Derived-bar jobs: roll the stored one-minute bars up to coarser intervals.

Each job reads ``candles`` (copies collapsed, NaN read as NULL), derives the
target bars and writes them as a derived archive
under the target label. The returned frame is what the archive holds for
those labels afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barkeep.operators.resample import check_targets, incomplete_buckets, resample, with_year
from barkeep.plans.workspace import Workspace
from barkeep.sources.tables import collect_enabled_targets, read_stored_bars, read_table
from barkeep.schema import BAR_COLUMNS
from barkeep.plans.sqlparts import ENABLED_LABELS, STORED_BARS_CTE, bucket_sql, resample_sql, year_sql


def derive_into_archive(spark: SparkSession, base: DataFrame, labels: list[str], purpose: str) -> DataFrame:
    """Resample ``base`` to ``labels``, write them as a derived archive, read back."""
    bars = resample(base, labels)
    ws = Workspace.create(spark, purpose)
    ws.archive.write_new(bars)
    return ws.archive.read_bars(intervals=labels)


INTRADAY_LABELS = ("5m", "10m", "30m", "1h")


def _resample_job(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    return derive_into_archive(spark, read_stored_bars(spark, tables_dir), [label], f"resample-{label}")


def resample_5m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute bars per market, epoch aligned."""
    return _resample_job(spark, tables_dir, "5m")


def resample_10m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute bars per market, epoch aligned."""
    return _resample_job(spark, tables_dir, "10m")


def resample_30m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty-minute bars per market, epoch aligned."""
    return _resample_job(spark, tables_dir, "30m")


def resample_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly bars per market."""
    return _resample_job(spark, tables_dir, "1h")


def resample_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC daily bars per market."""
    return _resample_job(spark, tables_dir, "1d")


def resample_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monday-start weekly bars per market; weeks may straddle years."""
    return _resample_job(spark, tables_dir, "1w")


def resample_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-month bars per market."""
    return _resample_job(spark, tables_dir, "1mo")


def resample_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-year bars per market."""
    return _resample_job(spark, tables_dir, "1yr")


def resample_intraday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four intraday widths (5m, 10m, 30m, 1h) in one scan and one shuffle."""
    return derive_into_archive(spark, read_stored_bars(spark, tables_dir), list(INTRADAY_LABELS), "resample-intraday")


def resample_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enabled target of ``target_intervals`` in one scan and one shuffle.

    An enabled label the archive cannot derive fails the job, naming it.
    """
    labels = check_targets(collect_enabled_targets(read_table(spark, tables_dir, "target_intervals")))
    return derive_into_archive(spark, read_stored_bars(spark, tables_dir), labels, "resample-all")


def canonical_derived_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All enabled derived bars in the archive's stored layout, with ``year``."""
    labels = check_targets(collect_enabled_targets(read_table(spark, tables_dir, "target_intervals")))
    return with_year(resample(read_stored_bars(spark, tables_dir), labels)).select(*BAR_COLUMNS, "year")


def drop_incomplete_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours that hold bars but yield no hourly bar, and which of OHLC is missing."""
    return incomplete_buckets(read_stored_bars(spark, tables_dir), "1h")



# Reference SQL (DuckDB) for each job's result, used by the tests.
def _resample_reference(label: str) -> str:
    return f"WITH {STORED_BARS_CTE} {resample_sql([label])}"


RESAMPLE_5M_SQL = _resample_reference("5m")
RESAMPLE_10M_SQL = _resample_reference("10m")
RESAMPLE_30M_SQL = _resample_reference("30m")
RESAMPLE_1H_SQL = _resample_reference("1h")
RESAMPLE_DAILY_SQL = _resample_reference("1d")
RESAMPLE_WEEKLY_SQL = _resample_reference("1w")
RESAMPLE_MONTHLY_SQL = _resample_reference("1mo")
RESAMPLE_YEARLY_SQL = _resample_reference("1yr")
RESAMPLE_INTRADAY_SQL = f"WITH {STORED_BARS_CTE} {resample_sql(INTRADAY_LABELS)}"

# The enabled labels of the settings table, all derived in one statement.
RESAMPLE_ALL_SQL = (
    f"WITH {STORED_BARS_CTE}, derived AS ({resample_sql(ENABLED_LABELS)}) "
    "SELECT d.* FROM derived d JOIN target_intervals t ON t.label = d.\"interval\" AND t.enabled")

CANONICAL_LAYOUT_SQL = (
    f"WITH {STORED_BARS_CTE}, derived AS ({resample_sql(ENABLED_LABELS)}) "
    f"SELECT d.*, {year_sql()} AS year FROM derived d "
    "JOIN target_intervals t ON t.label = d.\"interval\" AND t.enabled")

DROP_INCOMPLETE_BARS_SQL = f"""
WITH {STORED_BARS_CTE},
hours AS (
  SELECT symbol, {bucket_sql('1h')} AS open_time, count(*) AS bars,
    count("open") AS n_open, count(high) AS n_high, count(low) AS n_low, count("close") AS n_close
  FROM stored WHERE "interval" = '1m' GROUP BY ALL)
SELECT symbol, '1h' AS "interval", open_time, bars::BIGINT AS bars,
  list_filter([CASE WHEN n_open = 0 THEN 'open' END, CASE WHEN n_high = 0 THEN 'high' END,
               CASE WHEN n_low = 0 THEN 'low' END, CASE WHEN n_close = 0 THEN 'close' END],
              lambda x: x IS NOT NULL) AS missing
FROM hours WHERE n_open = 0 OR n_high = 0 OR n_low = 0 OR n_close = 0"""
