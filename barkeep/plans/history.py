"""Jobs over the archive's past: states of every bar, and markets that move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barkeep.operators import history, indicators
from barkeep.operators.resample import resample
from barkeep.operators.series import tracked_only
from barkeep.plans.bars import resample_all
from barkeep.plans.sqlparts import PAGES_CTE, STORED_BARS_CTE, resample_sql
from barkeep.schema import VALUE_COLUMNS
from barkeep.sources.pages import decoded_bars
from barkeep.sources.tables import read_stored_bars, read_table


def archive_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state the archive has been in while pages landed, to reproduce past results."""
    return history.bar_history(read_stored_bars(spark, tables_dir), decoded_bars(read_table(spark, tables_dir, "kline_pages")))


def return_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of hourly returns for every pair of tracked markets."""
    tracked = tracked_only(read_stored_bars(spark, tables_dir), read_table(spark, tables_dir, "markets"))
    return history.return_correlations(resample(tracked, "1h"))


def trading_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving average, relative strength and true range of every market at every enabled derived interval."""
    return indicators.trading_indicators(resample_all(spark, tables_dir))


# Reference SQL (DuckDB) for each job's result, used by the tests.
_SQL_VALUES = ", ".join(f'"{name}"' for name in VALUE_COLUMNS)

ARCHIVE_HISTORY_SQL = f"""WITH {PAGES_CTE}, {STORED_BARS_CTE},
v AS (SELECT symbol, "interval", open_time, 0 AS src, NULL::BIGINT AS batch_seq, NULL::TIMESTAMPTZ AS landed_at,
        NULL::BIGINT AS page_id, NULL::INTEGER AS position, {_SQL_VALUES} FROM stored
      UNION ALL SELECT symbol, "interval", open_time, 1, batch_seq, landed_at, page_id, position, {_SQL_VALUES} FROM decoded),
moments AS (SELECT DISTINCT symbol, "interval", open_time, landed_at AS moment FROM v),
current AS (
  SELECT m.moment, v.* FROM moments m JOIN v USING (symbol, "interval", open_time)
  WHERE v.landed_at IS NULL OR v.landed_at <= m.moment
  QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time, m.moment ORDER BY src DESC,
    batch_seq DESC NULLS LAST, landed_at DESC NULLS LAST, page_id DESC NULLS LAST, position DESC NULLS LAST) = 1),
steps AS (
  SELECT *, row({_SQL_VALUES}) AS bar, lag(row({_SQL_VALUES})) OVER k AS before, row_number() OVER k AS step FROM current
  WINDOW k AS (PARTITION BY symbol, "interval", open_time ORDER BY moment NULLS FIRST))
SELECT symbol, "interval", open_time, row_number() OVER k AS version, moment AS valid_from, lead(moment) OVER k AS valid_to,
  {_SQL_VALUES}
FROM steps WHERE step = 1 OR bar IS DISTINCT FROM before
WINDOW k AS (PARTITION BY symbol, "interval", open_time ORDER BY moment NULLS FIRST)"""

RETURN_CORRELATIONS_SQL = f"""WITH {STORED_BARS_CTE}, hourly AS ({resample_sql(['1h'], 'stored')}),
r AS (SELECT n.symbol, n.open_time, n."close" / p."close" - 1 AS change FROM hourly n
      JOIN hourly p ON p.symbol = n.symbol AND p.open_time = n.open_time - 3600000
      WHERE p."close" <> 0 AND n.symbol IN (SELECT symbol FROM markets WHERE tracked))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
  CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM r a JOIN r b ON a.open_time = b.open_time AND a.symbol < b.symbol GROUP BY ALL HAVING count(*) >= 2"""
