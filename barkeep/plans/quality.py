"""Data-quality reports over the stored archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.operators.quality import bar_differences, bar_quality, stale_series
from barkeep.operators.resample import resample
from barkeep.plans.sqlparts import ENABLED_LABELS, MEASURE_NAMES, STORED_BARS_CTE, resample_sql
from barkeep.settings import BASE_INTERVAL, DEFAULT_AS_OF_MS
from barkeep.sources.tables import collect_enabled_targets, read_stored_bars, read_table, stored_bars

# A tracked market is stale when its newest bar is over a day old.
STALE_AFTER_MS = 86_400_000


def bar_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored series: bars with low above high, keys off the grid, bars
    without any price, zero-volume bars and unexpected close times."""
    return bar_quality(read_stored_bars(spark, tables_dir))


def stale_markets(spark: SparkSession, tables_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                  max_age_ms: int = STALE_AFTER_MS) -> DataFrame:
    """Tracked markets the archive has not reached within ``max_age_ms`` of the clock."""
    return stale_series(read_stored_bars(spark, tables_dir), read_table(spark, tables_dir, "markets"),
                        as_of_ms, max_age_ms, BASE_INTERVAL)


def derived_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buckets where the stored derived bars disagree with a rebuild from the stored base bars.

    Audits incremental refreshes: nothing is listed once the rebuilt bars replace the stored ones.
    """
    labels = collect_enabled_targets(read_table(spark, tables_dir, "target_intervals"))
    stored = stored_bars(read_table(spark, tables_dir, "derived_candles").where(F.col("interval").isin(labels)))
    return bar_differences(stored, resample(read_stored_bars(spark, tables_dir), labels))


# Reference SQL (DuckDB) for each job's result, used by the tests.
BAR_QUALITY_REPORT_SQL = f"""WITH {STORED_BARS_CTE}
SELECT symbol, "interval", count(*) AS bars,
  count(*) FILTER (WHERE low > high) AS inverted_range,
  count(*) FILTER (WHERE open_time % 60000 <> 0) AS off_grid,
  count(*) FILTER (WHERE "open" IS NULL AND high IS NULL AND low IS NULL AND "close" IS NULL) AS no_prices,
  count(*) FILTER (WHERE volume = 0 AND number_of_trades = 0) AS zero_volume,
  count(*) FILTER (WHERE close_time <> open_time + 59999) AS odd_close_time
FROM stored GROUP BY symbol, "interval\""""

STALE_MARKETS_SQL = f"""WITH {STORED_BARS_CTE},
newest AS (SELECT symbol, max(open_time) AS latest_open_time FROM stored WHERE "interval" = '1m' GROUP BY symbol)
SELECT m.symbol, '1m' AS "interval", n.latest_open_time, {DEFAULT_AS_OF_MS} - n.latest_open_time AS age_ms
FROM (SELECT DISTINCT symbol FROM markets WHERE tracked) m LEFT JOIN newest n USING (symbol)
WHERE n.latest_open_time IS NULL OR n.latest_open_time < {DEFAULT_AS_OF_MS - STALE_AFTER_MS}"""

_VALUES = ("open", "high", "low", "close", "volume", "close_time", "quote_asset_volume", "number_of_trades",
           "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume")
_CHANGED = ", ".join(
    f"""CASE WHEN s."{c}" IS DISTINCT FROM r."{c}" """
    + (f"""AND coalesce(abs(s."{c}" - r."{c}") > 1e-9 * greatest(abs(s."{c}"), abs(r."{c}")), true) """ if c in MEASURE_NAMES else "")
    + f"THEN '{c}' END" for c in _VALUES)

DERIVED_DRIFT_SQL = f"""WITH {STORED_BARS_CTE}, r AS ({resample_sql(ENABLED_LABELS, 'stored')}),
s AS ({STORED_BARS_CTE[len('stored AS ('):-1].replace('FROM candles', 'FROM derived_candles')}
      WHERE "interval" IN (SELECT label FROM target_intervals WHERE enabled)),
both_sides AS (SELECT coalesce(s.symbol, r.symbol) AS symbol, coalesce(s."interval", r."interval") AS "interval",
    coalesce(s.open_time, r.open_time) AS open_time,
    CASE WHEN s.symbol IS NULL THEN 'missing' WHEN r.symbol IS NULL THEN 'extra' ELSE 'different' END AS kind,
    CASE WHEN s.symbol IS NULL OR r.symbol IS NULL THEN []::VARCHAR[]
         ELSE list_filter([{_CHANGED}], lambda x: x IS NOT NULL) END AS changed_columns
  FROM s FULL JOIN r ON s.symbol = r.symbol AND s."interval" = r."interval" AND s.open_time = r.open_time)
SELECT * FROM both_sides WHERE kind <> 'different' OR len(changed_columns) > 0"""
