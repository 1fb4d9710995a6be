"""Shared pieces of the DuckDB reference SQL that the tests compare jobs with.

The reference SQL states each job's result declaratively over the input
tables (registered as views under their table names). It is only used by
tests, never by the jobs themselves.
"""

from __future__ import annotations

MEASURE_NAMES = ("open", "high", "low", "close", "volume", "quote_asset_volume",
                 "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume")

BAR_SELECT = ('symbol, "interval", open_time, "open", high, low, "close", volume, close_time, '
              'quote_asset_volume, number_of_trades, taker_buy_base_asset_volume, '
              'taker_buy_quote_asset_volume')

# Stored bars: copies collapsed, NaN read as NULL.
STORED_BARS_CTE = (
    'stored AS (SELECT DISTINCT ON (symbol, "interval", open_time) '
    'symbol, "interval", open_time, close_time, number_of_trades, '
    + ", ".join(f'CASE WHEN isnan("{m}") THEN NULL ELSE "{m}" END AS "{m}"' for m in MEASURE_NAMES)
    + " FROM candles)"
)


def pmod_sql(expr: str, width: int) -> str:
    return f"((({expr}) % {width}) + {width}) % {width}"


def bucket_sql(label: str, t: str = "open_time") -> str:
    """Bucket start of derived ``label`` in DuckDB SQL."""
    fixed = {"5m": 300000, "10m": 600000, "30m": 1800000, "1h": 3600000, "1d": 86400000}
    if label in fixed:
        return f"({t} - {pmod_sql(t, fixed[label])})"
    if label == "1w":
        return f"({t} - {pmod_sql(f'{t} - 345600000', 604800000)})"
    unit = {"1mo": "month", "1yr": "year"}[label]
    return f"epoch_ms(date_trunc('{unit}', make_timestamp({t} * 1000)))"


def year_sql(t: str = "open_time") -> str:
    return f"CAST(year(make_timestamp({t} * 1000)) AS INTEGER)"


def resample_sql(labels, source: str = "stored") -> str:
    """Derived bars of ``labels`` from base bars of relation ``source``."""
    parts = []
    for label in labels:
        parts.append(
            f"SELECT symbol, '{label}' AS \"interval\", {bucket_sql(label)} AS bucket, * EXCLUDE (symbol, \"interval\") "
            f"FROM {source} WHERE \"interval\" = '1m'")
    bucketed = " UNION ALL ".join(parts)
    return f"""
SELECT * FROM (
  SELECT symbol, "interval", bucket AS open_time,
    arg_min("open", open_time) FILTER (WHERE "open" IS NOT NULL) AS "open",
    max(high) AS high, min(low) AS low,
    arg_max("close", open_time) FILTER (WHERE "close" IS NOT NULL) AS "close",
    coalesce(sum(volume), 0)::DOUBLE AS volume,
    max(close_time) AS close_time,
    coalesce(sum(quote_asset_volume), 0)::DOUBLE AS quote_asset_volume,
    coalesce(sum(number_of_trades), 0)::BIGINT AS number_of_trades,
    coalesce(sum(taker_buy_base_asset_volume), 0)::DOUBLE AS taker_buy_base_asset_volume,
    coalesce(sum(taker_buy_quote_asset_volume), 0)::DOUBLE AS taker_buy_quote_asset_volume
  FROM ({bucketed}) GROUP BY symbol, "interval", bucket
) WHERE "open" IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND "close" IS NOT NULL"""


ENABLED_LABELS = ("5m", "10m", "30m", "1h", "1d", "1w", "1mo", "1yr")


def _int_ok(k: int) -> str:
    return (f"coalesce(CASE json_type(r->{k}) WHEN 'BIGINT' THEN true "
            f"WHEN 'UBIGINT' THEN TRY_CAST(r->>{k} AS BIGINT) IS NOT NULL "
            f"WHEN 'VARCHAR' THEN regexp_full_match(r->>{k}, '-?[0-9]+') "
            f"AND TRY_CAST(r->>{k} AS BIGINT) IS NOT NULL ELSE false END, false)")


def _int_value(k: int, name: str) -> str:
    return f"TRY_CAST(r->>{k} AS BIGINT) AS {name}"


def measure_sql(k: int, name: str) -> str:
    return (f"CASE WHEN json_type(r->{k}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (r->>{k})::DOUBLE "
            f"WHEN json_type(r->{k}) = 'VARCHAR' AND regexp_full_match(r->>{k}, "
            f"'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(r->>{k} AS DOUBLE) END AS \"{name}\"")


_FIELDS = ("open_time", "open", "high", "low", "close", "volume", "close_time", "quote_asset_volume",
           "number_of_trades", "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume")

# Page validation and decoding of kline_pages:
#   page_status(page_id, symbol, interval, batch_seq, landed_at, reason, code, bad_position, n_rows)
#   payload_rows(page_id, position, r)   rows of array pages
#   decoded(page_id, position, symbol, interval, batch_seq, landed_at, <11 fields>)  loadable pages only
PAGES_CTE = f"""
pre AS (
  SELECT page_id, symbol, "interval", batch_seq, landed_at, payload,
    CASE WHEN payload IS NULL THEN 'null_payload'
         WHEN NOT json_valid(payload) THEN 'not_json'
         WHEN json_type(payload) = 'OBJECT' THEN 'error_object'
         WHEN json_type(payload) <> 'ARRAY' THEN 'not_rows' END AS pre_reason
  FROM kline_pages),
payload_rows AS (
  SELECT page_id, i::INTEGER AS position, payload->(i::INTEGER) AS r
  FROM (SELECT page_id, payload, unnest(range(json_array_length(payload)::BIGINT)) AS i
        FROM pre WHERE pre_reason IS NULL)),
row_check AS (
  SELECT page_id, position, json_type(r) = 'ARRAY' AS is_row,
    {_int_ok(0)} AND {_int_ok(6)} AND {_int_ok(8)} AS ints_ok
  FROM payload_rows),
page_check AS (
  SELECT page_id, bool_and(is_row) AS all_rows,
    min(CASE WHEN NOT ints_ok THEN position END) AS first_bad, count(*) AS n_rows
  FROM row_check GROUP BY page_id),
page_status AS (
  SELECT p.page_id, p.symbol, p."interval", p.batch_seq, p.landed_at,
    coalesce(p.pre_reason,
      CASE WHEN NOT coalesce(c.all_rows, true) THEN 'not_rows'
           WHEN c.first_bad IS NOT NULL THEN 'bad_integer' END) AS reason,
    CASE WHEN p.pre_reason = 'error_object' THEN TRY_CAST(p.payload->>'code' AS BIGINT) END AS code,
    coalesce(c.n_rows, 0) AS n_rows, c.first_bad AS first_bad
  FROM pre p LEFT JOIN page_check c USING (page_id)),
decoded AS (
  SELECT s.page_id, pr.position, s.symbol, s."interval", s.batch_seq, s.landed_at,
    {_int_value(0, 'open_time')}, {measure_sql(1, 'open')}, {measure_sql(2, 'high')},
    {measure_sql(3, 'low')}, {measure_sql(4, 'close')}, {measure_sql(5, 'volume')},
    {_int_value(6, 'close_time')}, {measure_sql(7, 'quote_asset_volume')},
    {_int_value(8, 'number_of_trades')}, {measure_sql(9, 'taker_buy_base_asset_volume')},
    {measure_sql(10, 'taker_buy_quote_asset_volume')}
  FROM page_status s JOIN payload_rows pr USING (page_id) WHERE s.reason IS NULL),
upstream AS (
  SELECT * FROM decoded
  QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time
    ORDER BY batch_seq DESC, landed_at DESC, page_id DESC, position DESC) = 1)"""
