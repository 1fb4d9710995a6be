"""Report markets whose bars stop arriving while pages stream in.

Each series keeps its last sign of life: its first page, then every page that brings bars. A
timer set :data:`PATIENCE` later reports the series as silent; the next sign withdraws the report.
A silence that begins and ends within one micro-batch is found in the order of landing times and
counted too, so results don't depend on how pages fall into micro-batches. Reports of
each micro-batch are written under its number: one repeated after a stop replaces its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from barkeep.plans.sqlparts import PAGES_CTE
from barkeep.plans.workspace import Workspace
from barkeep.schema import SERIES
from barkeep.sources.pages import classify_pages
from barkeep.streaming import versions
from barkeep.streaming.archive_stream import page_stream

# The daily run and some slack.
PATIENCE = timedelta(hours=30)
_PATIENCE_US = int(PATIENCE.total_seconds()) * 1_000_000
_STATE = "last_sign long, last_bars long, silences long, silent boolean"
# Times in microseconds; seen is the landing time of the latest page.
REPORT = f"symbol string, interval string, seen long, {_STATE}"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class SilenceMonitor(StatefulProcessor):
    """One status row per series whenever pages arrive or its timer runs out."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("signs", _STATE)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        last_sign, last_bars, silences, silent = self.state.get() or (None, None, 0, False)
        before = last_sign
        for page in sorted(rows, key=lambda row: row["at"]):
            seen = page["at"]
            if last_sign is None or page["brings_bars"]:
                if last_sign is not None and not silent and seen - last_sign > _PATIENCE_US:
                    silences += 1
                last_sign, silent = seen, False
            if page["brings_bars"]:
                last_bars = seen
        self.state.update((last_sign, last_bars, silences, silent))
        if last_sign != before:
            if before is not None and not silent:
                self.handle.deleteTimer(self._due(before))
            self.handle.registerTimer(self._due(last_sign))
        yield Row(symbol=key[0], interval=key[1], seen=seen, last_sign=last_sign, last_bars=last_bars, silences=silences, silent=silent)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        last_sign, last_bars, silences, silent = self.state.get()
        if not silent and self._due(last_sign) <= expiredTimerInfo.getExpiryTimeInMs():
            silences, silent = silences + 1, True
            self.state.update((last_sign, last_bars, silences, silent))
            yield Row(symbol=key[0], interval=key[1], seen=last_sign + _PATIENCE_US + 1, last_sign=last_sign, last_bars=last_bars,
                      silences=silences, silent=silent)

    def close(self) -> None:
        pass

    @staticmethod
    def _due(last_sign: int) -> int:
        """The first full millisecond at which more than the patience has passed."""
        return (last_sign + _PATIENCE_US) // 1000 + 1


def watch_silence(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """Follow a stream of pages, write reports under ``root`` and return each series' status.

    Pages must arrive in the order of their landing times; ``root`` also holds the checkpoint
    from which a stopped run goes on.
    """
    signs = (classify_pages(pages.withWatermark("landed_at", "1 hour"))
             .select(*SERIES, "landed_at", F.unix_micros("landed_at").alias("at"),
                     (F.col("reason").isNull() & (F.size("rows") > 0)).alias("brings_bars")))
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, _ROCKSDB)  # the store that can hold timers
    try:
        reports = signs.groupBy(*SERIES).transformWithState(SilenceMonitor(), REPORT, "Update", "EventTime")
        query = (reports.writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint")
                 .foreachBatch(lambda rows, epoch: versions.write_version(rows, f"{root}/reports", epoch))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(setting, before)
    return current_status(versions.read_all_epochs(spark, f"{root}/reports", spark.createDataFrame([], REPORT).schema))


def current_status(reports: DataFrame) -> DataFrame:
    """The latest status of each series, with silences that the newest page shows but no timer has reported yet."""
    latest = reports.groupBy(*SERIES).agg(F.max_by(F.struct("*"), F.struct("last_sign", "silences", "seen")).alias("s"),
                                          F.max(F.when(~F.col("silent"), F.col("seen"))).alias("seen"))
    now = F.max("seen").over(Window.partitionBy())  # over one row per series
    overdue = ~F.col("s.silent") & (F.col("now") - F.col("s.last_sign") > _PATIENCE_US)
    return latest.withColumn("now", now).select(
        *SERIES, F.timestamp_micros("s.last_bars").alias("last_bars_at"),
        (F.col("s.silences") + overdue.cast("int")).alias("silences"), (F.col("s.silent") | overdue).alias("silent"))


def stream_silent_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each market last brought bars, how often it fell silent, and whether it is silent now."""
    ws = Workspace.create(spark, "silent-markets")
    return watch_silence(spark, page_stream(spark, f"{tables_dir.rstrip('/')}/kline_pages.parque[t]"), ws.root)


# Reference SQL (DuckDB) for the result, used by the tests.
SILENT_MARKETS_SQL = f"""WITH {PAGES_CTE},
p AS (SELECT symbol, "interval", landed_at, reason IS NULL AND n_rows > 0 AS brings,
        row_number() OVER (PARTITION BY symbol, "interval" ORDER BY landed_at) AS n FROM page_status),
s AS (SELECT symbol, "interval", landed_at, lead(landed_at, 1, (SELECT max(landed_at) FROM kline_pages))
        OVER (PARTITION BY symbol, "interval" ORDER BY landed_at) AS following FROM p WHERE brings OR n = 1),
g AS (SELECT symbol, "interval", count(*) FILTER (WHERE following - landed_at > INTERVAL 30 HOURS) AS silences,
        max(landed_at) AS last_sign FROM s GROUP BY ALL)
SELECT g.symbol, g."interval", (SELECT max(landed_at) FROM p WHERE brings AND p.symbol = g.symbol AND p."interval" = g."interval") AS last_bars_at,
  g.silences, (SELECT max(landed_at) FROM kline_pages) - g.last_sign > INTERVAL 30 HOURS AS silent
FROM g"""
