"""Column names, types and schemas shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# Positional fields 0-10 of one raw candle row, in payload order.
PAYLOAD_FIELDS = (
    "open_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time",
    "quote_asset_volume",
    "number_of_trades",
    "taker_buy_base_asset_volume",
    "taker_buy_quote_asset_volume",
)

# The eight price and volume fields; parsed leniently.
MEASURES = (
    "open",
    "high",
    "low",
    "close",
    "volume",
    "quote_asset_volume",
    "taker_buy_base_asset_volume",
    "taker_buy_quote_asset_volume",
)

# The two times and the trade count; parsed strictly.
INTEGER_FIELDS = ("open_time", "close_time", "number_of_trades")

# Volumes that roll up by sum (number_of_trades is summed too, as a long).
VOLUMES = (
    "volume",
    "quote_asset_volume",
    "taker_buy_base_asset_volume",
    "taker_buy_quote_asset_volume",
)

SERIES = ("symbol", "interval")
BAR_KEY = ("symbol", "interval", "open_time")
BAR_COLUMNS = ("symbol", "interval") + PAYLOAD_FIELDS
# Value columns of a bar, in stored order (everything but the key).
VALUE_COLUMNS = tuple(c for c in BAR_COLUMNS if c not in BAR_KEY)

_TYPES = {
    "symbol": T.StringType(),
    "interval": T.StringType(),
    "open_time": T.LongType(),
    "close_time": T.LongType(),
    "number_of_trades": T.LongType(),
}

BAR_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.DoubleType()), True) for c in BAR_COLUMNS]
)

# The archive stores the bar columns plus the partition year.
ARCHIVE_SCHEMA = T.StructType(list(BAR_SCHEMA.fields) + [T.StructField("year", T.IntegerType(), True)])
ARCHIVE_PARTITIONS = ("symbol", "interval", "year")

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("interval", T.StringType(), True),
        T.StructField("batch_seq", T.LongType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

STATE_COLUMNS = (
    "series_key",
    "backfill_cursor_ms",
    "first_open_time_ms",
    "last_repaired_through_ms",
    "last_rows_written",
    "latest_open_time_ms",
    "updated_at_ms",
)
STATE_SCHEMA = T.StructType(
    [T.StructField("series_key", T.StringType(), True)]
    + [T.StructField(c, T.LongType(), True) for c in STATE_COLUMNS[1:]]
)

MARKETS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("base_asset", T.StringType(), True),
        T.StructField("quote_asset", T.StringType(), True),
        T.StructField("tracked", T.BooleanType(), True),
        T.StructField("listed_at", T.TimestampType(), True),
    ]
)

LOAD_RANGES_SCHEMA = T.StructType(
    [
        T.StructField("range_id", T.LongType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("interval", T.StringType(), True),
        T.StructField("start_ms", T.LongType(), True),
        T.StructField("end_ms", T.LongType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("page_limit", T.IntegerType(), True),
    ]
)

KNOWN_GAPS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("interval", T.StringType(), True),
        T.StructField("gap_start_ms", T.LongType(), True),
        T.StructField("gap_end_ms", T.LongType(), True),
        T.StructField("noted_at", T.TimestampType(), True),
    ]
)

TARGETS_SCHEMA = T.StructType(
    [
        T.StructField("label", T.StringType(), True),
        T.StructField("enabled", T.BooleanType(), True),
    ]
)

TABLE_SCHEMAS = {
    "candles": BAR_SCHEMA,
    "derived_candles": BAR_SCHEMA,
    "kline_pages": PAGES_SCHEMA,
    "series_state": STATE_SCHEMA,
    "markets": MARKETS_SCHEMA,
    "load_ranges": LOAD_RANGES_SCHEMA,
    "known_gaps": KNOWN_GAPS_SCHEMA,
    "target_intervals": TARGETS_SCHEMA,
}
