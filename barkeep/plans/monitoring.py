"""Monitoring and research jobs over the whole archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.operators import monitoring, outages
from barkeep.operators.resample import resample
from barkeep.operators.series import tracked_only
from barkeep.operators.versions import apply_batch
from barkeep.plans.history import ARCHIVE_HISTORY_SQL, archive_history
from barkeep.plans.sqlparts import STORED_BARS_CTE, resample_sql
from barkeep.plans.workspace import Workspace, write_table
from barkeep.settings import BASE_INTERVAL, REPAIR_LOOKBACK_MS
from barkeep.sources.pages import decoded_bars
from barkeep.sources.tables import read_stored_bars, read_table

# A volume this many times the usual one is a spike.
SPIKE = 20


def shared_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When most tracked markets lack bars at once: outages of the exchange, not of single markets."""
    bars = tracked_only(read_table(spark, tables_dir, "candles"), read_table(spark, tables_dir, "markets"))
    return outages.shared_outages(bars.where(F.col("interval") == BASE_INTERVAL), REPAIR_LOOKBACK_MS)


def volume_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose volume stands far above the usual one of their market and hour, to spot feed errors."""
    return monitoring.volume_spikes(read_stored_bars(spark, tables_dir), SPIKE)


def archive_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each series by day, month and year, before and after the landed pages are loaded."""
    before = read_stored_bars(spark, tables_dir)
    after = apply_batch(before, decoded_bars(read_table(spark, tables_dir, "kline_pages")))
    both = [monitoring.series_digests(bars).select(F.lit(name).alias("archive"), "*") for name, bars in (("before", before), ("after", after))]
    return both[0].unionByName(both[1])


def revision_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How old bars are when the exchange revises them, to choose how many days a run must reload."""
    return monitoring.revision_ages(archive_history(spark, tables_dir))


def research_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All tracked markets on a common hourly clock without look-ahead, written as a table."""
    tracked = tracked_only(read_stored_bars(spark, tables_dir), read_table(spark, tables_dir, "markets"))
    return write_table(monitoring.research_panel(resample(tracked, "1h")), Workspace.create(spark, "research-panel").path("panel"))


# Reference SQL (DuckDB) for each job's result, used by the tests.
SHARED_OUTAGES_SQL = f"""
WITH m AS (SELECT DISTINCT symbol, open_time // 60000 * 60000 AS t FROM candles
           WHERE "interval" = '1m' AND symbol IN (SELECT symbol FROM markets WHERE tracked)),
w AS (SELECT *, lead(t) OVER (PARTITION BY symbol ORDER BY t) AS following FROM m),
live AS (SELECT symbol, t, 0 AS lacks FROM m
         UNION ALL SELECT symbol, unnest(range(t + 60000, following, 60000)), 1 FROM w
         WHERE following - t - 60000 BETWEEN 1 AND {REPAIR_LOOKBACK_MS}),
out AS (SELECT t, sum(lacks) AS lacking FROM live GROUP BY t HAVING sum(lacks) >= 2 AND 2 * sum(lacks) > count(*)),
runs AS (SELECT *, t - 60000 * row_number() OVER (ORDER BY t) AS run FROM out)
SELECT min(t) AS outage_start, max(t) + 60000 AS outage_end, max(lacking)::BIGINT AS peak_markets, sum(lacking)::BIGINT AS missing_bars
FROM runs GROUP BY run"""

VOLUME_SPIKES_SQL = f"""WITH {STORED_BARS_CTE}, h AS (SELECT *, open_time // 3600000 % 24 AS hour FROM stored),
usual AS (SELECT symbol, "interval", hour, quantile_disc(volume, 0.5) AS usual_volume FROM h WHERE volume > 0 GROUP BY ALL)
SELECT symbol, "interval", open_time, volume, usual_volume FROM h JOIN usual USING (symbol, "interval", hour)
WHERE volume > {SPIKE} * usual_volume"""

REVISION_AGES_SQL = f"""WITH h AS ({ARCHIVE_HISTORY_SQL}),
a AS (SELECT floor((epoch_ms(valid_from) - open_time) / 86400000)::BIGINT AS age_days, symbol FROM h WHERE version > 1),
g AS (SELECT age_days, count(*) AS revisions, count(DISTINCT symbol) AS markets FROM a GROUP BY age_days)
SELECT *, sum(revisions) OVER (ORDER BY age_days) / sum(revisions) OVER () AS share_within FROM g"""

RESEARCH_PANEL_SQL = f"""WITH {STORED_BARS_CTE}, tracked AS (SELECT * FROM stored WHERE symbol IN (SELECT symbol FROM markets WHERE tracked)),
b AS ({resample_sql(['1h'], 'tracked')}),
times AS (SELECT unnest(range(min(open_time) + 3600000, max(open_time) + 3600001, 3600000)) AS as_of FROM b),
p AS (SELECT b.symbol, as_of, arg_max("close", open_time) AS "close", max(open_time) AS last, sum(quote_asset_volume) AS quote_volume_24h
      FROM times JOIN b ON b.open_time >= as_of - 86400000 AND b.open_time < as_of GROUP BY ALL)
SELECT p.symbol, p.as_of, p."close", (p.as_of - p.last) // 3600000 - 1 AS hours_old,
  CASE WHEN q."close" <> 0 THEN p."close" / q."close" - 1 END AS return_24h, p.quote_volume_24h
FROM p LEFT JOIN p q ON q.symbol = p.symbol AND q.as_of = p.as_of - 86400000"""
