"""barkeep: keep an archive of OHLCV price bars current with Spark.

The package decodes raw candle pages landed from an exchange, rolls one-minute
bars up to coarser intervals, maintains a Parquet archive partitioned by
symbol, interval and UTC year with last-write-wins upserts, finds holes in
every series and plans repair and backfill loads. Every operator is a
``DataFrame -> DataFrame`` transformation that handles all series at once.
"""

__version__ = "0.1.0"
