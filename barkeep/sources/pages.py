"""Landed pages from the exchange's candle endpoint: validation and decoding.

A page holds ``payload``, JSON text of an array of positional rows (fields 0-10
as in :data:`barkeep.schema.PAYLOAD_FIELDS`; later fields are ignored). A
page is loadable when the payload is an array of arrays and, in every row,
fields 0 (open_time), 6 (close_time) and 8 (number_of_trades) are strict
integers. Everything is decided per page with array functions on the page's
own row, so validation and decoding are map-only: no shuffle, whatever the
number of pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.functions.parse import as_written, is_strict_long, lenient_double, parse_rows, parse_value, strict_long
from barkeep.schema import BAR_COLUMNS, MEASURES, PAYLOAD_FIELDS

PAGE_COLUMNS = ("page_id", "symbol", "interval", "batch_seq", "landed_at")
_FIELD_INDEX = {name: i for i, name in enumerate(PAYLOAD_FIELDS)}
_INTEGER_INDEXES = (0, 6, 8)

def _row_is_bad(row: Column) -> Column:
    ok = F.lit(True)
    for i in _INTEGER_INDEXES:
        ok = ok & is_strict_long(F.get(row, i))
    return ~ok


def spread_pages(pages: DataFrame) -> DataFrame:
    """Spread pages over the session's cores.

    Payloads are long, and a landed file often holds all of its pages in one row group,
    which a single task reads however many splits the file has. Hash-partitioning on
    page_id is deterministic, so a retried task sees the same pages. Streams are left as they are.
    """
    if pages.isStreaming:
        return pages
    return pages.repartition(max(pages.sparkSession.sparkContext.defaultParallelism, pages.rdd.getNumPartitions()), "page_id")


def with_rows(pages: DataFrame, payload: Column) -> DataFrame:
    """Pages with their parsed payload as ``rows``.

    The only element of an exploded array is worked out once per page. A plain column would
    be parsed again by every condition on it, and before the pages are spread.
    """
    return pages.select("*", F.explode(F.array(parse_rows(payload))).alias("rows"))


def classify_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``rows`` (parsed payload), ``reason`` (NULL when loadable),
    ``code`` (error objects) and ``bad_position`` (first row with a bad integer)."""
    rows = F.col("rows")
    json_value = parse_value(F.col("payload"))
    is_object = F.schema_of_variant(json_value).startswith("OBJECT")
    rows_ok = F.forall(rows, lambda r: r.isNotNull())
    bad_flags = F.transform(rows, _row_is_bad)
    first_bad = F.array_position(bad_flags, F.lit(True))
    reason = (F.when(F.col("payload").isNull(), F.lit("null_payload"))
              .when(rows.isNull() & json_value.isNull(), F.lit("not_json"))
              .when(rows.isNull() & is_object, F.lit("error_object"))
              .when(rows.isNull() | ~rows_ok, F.lit("not_rows"))
              .when(first_bad > 0, F.lit("bad_integer")))
    parsed = with_rows(spread_pages(pages), F.col("payload"))
    parsed = parsed.withColumn("reason", reason)
    return parsed.withColumns({
        "code": F.when(F.col("reason") == "error_object",
                       F.try_variant_get(json_value, "$.code", "bigint")),
        "bad_position": F.when(F.col("reason") == "bad_integer", (first_bad - 1).cast("int")),
    })


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Every page that cannot be loaded, with the first reason that applies."""
    return (classify_pages(pages)
            .where(F.col("reason").isNotNull())
            .select(*PAGE_COLUMNS, "reason", "code", "bad_position"))


def _explode_rows(classified: DataFrame) -> DataFrame:
    return classified.select(*PAGE_COLUMNS, F.posexplode("rows").alias("position", "fields"))


def payload_rows(pages: DataFrame) -> DataFrame:
    """One row per element of every payload that is an array of arrays.

    ``fields`` keeps every element as text, a number as written, the ignored twelfth included;
    short rows stay short. Pages with bad integers are still arrays of arrays
    and are listed; ``[]`` gives no rows.
    """
    classified = classify_pages(pages)
    ok = F.col("reason").isNull() | (F.col("reason") == "bad_integer")
    written = with_rows(classified.where(ok).drop("rows"), as_written(F.col("payload")))
    return _explode_rows(written).select(*PAGE_COLUMNS, F.col("position").cast("int"), "fields")


def _field(name: str) -> Column:
    return F.get(F.col("fields"), _FIELD_INDEX[name])


def _typed_fields() -> list[Column]:
    cols = []
    for name in PAYLOAD_FIELDS:
        if name in MEASURES:
            cols.append(lenient_double(_field(name)).alias(name))
        else:
            cols.append(strict_long(_field(name)).alias(name))
    return cols


def decode_pages(pages: DataFrame) -> DataFrame:
    """Typed bars of every loadable page, one per payload row.

    Columns: page_id, position, symbol, interval, the 11 payload fields, plus
    batch_seq and landed_at (the precedence of a version). Replayed pages and
    repeated keys are kept.
    """
    classified = classify_pages(pages).where(F.col("reason").isNull())
    exploded = _explode_rows(classified)
    return exploded.select(
        "page_id", F.col("position").cast("int").alias("position"), "symbol", "interval",
        *_typed_fields(), "batch_seq", "landed_at")


def decoded_bars(pages: DataFrame) -> DataFrame:
    """Decoded rows in the 13-column bar layout plus their precedence columns."""
    return decode_pages(pages).select(*BAR_COLUMNS, "page_id", "position", "batch_seq", "landed_at")


def lenient_measures(pages: DataFrame) -> DataFrame:
    """Measures of every row of every array-of-arrays page, bad integers or not."""
    return payload_rows(pages).select(
        "page_id", "position", *[lenient_double(_field(m)).alias(m) for m in MEASURES])


def strict_integer_rows(pages: DataFrame) -> DataFrame:
    """The three integer fields of every row of pages whose rows are all good."""
    classified = classify_pages(pages).where(F.col("reason").isNull())
    return _explode_rows(classified).select(
        "page_id", F.col("position").cast("int"),
        *[strict_long(_field(n)).alias(n) for n in ("open_time", "close_time", "number_of_trades")])


def failed_integer_pages(pages: DataFrame) -> DataFrame:
    """Array-of-arrays pages with a bad integer, and the first bad row."""
    return (classify_pages(pages).where(F.col("reason") == "bad_integer")
            .select("page_id", "symbol", "interval", "batch_seq", "bad_position"))
