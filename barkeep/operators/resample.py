"""Roll base bars up to coarser OHLCV bars.

All requested targets come from a single scan. Aggregates of buckets combine: bars are first
summed up by five minutes, which nest in every target, so that each target copies and
shuffles these few rows instead of all bars. Incomplete buckets are dropped only at the end: a bucket dropped for a
missing price would take its volumes with it.

Rules per bucket: ``open`` is the open of the earliest bar with a non-NULL
open and ``close`` the close of the latest bar with a non-NULL close; high is
the max and low the min; the four volumes and the trade count are sums of
non-NULL values, 0 when there are none; ``close_time`` is the max. Buckets
whose open, high, low or close ends up NULL produce no bar, and empty buckets
are never made. ``min_by``/``max_by`` with a masked ordering key keep the
plan a hash aggregate with a map-side partial step, so one hot market or a
year-long bucket never funnels its rows into a single task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.functions.time import DERIVED_LABELS, bucket_start, utc_year
from barkeep.schema import BAR_COLUMNS, VOLUMES
from barkeep.settings import BASE_INTERVAL

OHLC = ("open", "high", "low", "close")


def check_targets(labels: Iterable[str]) -> list[str]:
    """Validate derived labels; an unknown one fails with its name."""
    labels = list(dict.fromkeys(labels))
    bad = [lab for lab in labels if lab not in DERIVED_LABELS]
    if bad:
        raise ValueError(f"unsupported derived interval(s): {', '.join(map(repr, bad))}")
    return labels


def with_buckets(base: DataFrame, labels: list[str]) -> DataFrame:
    """Attach ``target`` and ``bucket`` columns, one row per base bar and label."""
    if not labels:
        return base.withColumns({"target": F.lit(None).cast("string"),
                                 "bucket": F.lit(None).cast("long")}).where(F.lit(False))
    if len(labels) == 1:
        return base.withColumns({"target": F.lit(labels[0]), "bucket": bucket_start(labels[0])})
    pairs = F.array(*[F.struct(F.lit(lab).alias("target"), bucket_start(lab).alias("bucket"))
                      for lab in labels])
    return base.withColumn("_tb", F.explode(pairs)).select("*", "_tb.target", "_tb.bucket").drop("_tb")


def _first_non_null(value: str) -> Column:
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col("open_time")))


def _last_non_null(value: str) -> Column:
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col("open_time")))


def bucket_aggregates() -> list[Column]:
    aggs = [
        _first_non_null("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        _last_non_null("close").alias("close"),
        F.max("close_time").alias("close_time"),
        F.coalesce(F.sum("number_of_trades"), F.lit(0)).cast("long").alias("number_of_trades"),
    ]
    aggs += [F.coalesce(F.sum(v), F.lit(0.0)).alias(v) for v in VOLUMES]
    return aggs


def resample_buckets(base: DataFrame, labels: list[str]) -> DataFrame:
    """Every non-empty bucket of every label, before incomplete buckets are dropped."""
    bars = F.count(F.lit(1))
    if len(labels) > 1:
        base = (with_buckets(base, ["5m"]).groupBy("symbol", "bucket").agg(*bucket_aggregates(), bars.alias("bars"))
                .withColumnRenamed("bucket", "open_time"))
        bars = F.sum("bars")
    return with_buckets(base, labels).groupBy("symbol", "target", "bucket").agg(*bucket_aggregates(), bars.alias("bars"))


def canonical_layout(bars: DataFrame, others: Iterable[str] = ()) -> DataFrame:
    """The 13 bar columns in stored order and types, labelled with the target; then any ``others``."""
    renamed = bars.withColumnRenamed("target", "interval").withColumnRenamed("bucket", "open_time")
    return renamed.select(
        *[F.col(c).cast(t) for c, t in zip(BAR_COLUMNS, _BAR_TYPES)], *others)


_BAR_TYPES = ("string", "string", "long", "double", "double", "double", "double", "double",
              "long", "double", "long", "double", "double")


def drop_incomplete(buckets: DataFrame) -> DataFrame:
    """Keep buckets whose open, high, low and close all have a value."""
    cond = F.lit(True)
    for c in OHLC:
        cond = cond & F.col(c).isNotNull()
    return buckets.where(cond)


def base_only(bars: DataFrame, base_interval: str = BASE_INTERVAL) -> DataFrame:
    """Restrict to the base interval (a partition filter on the archive)."""
    return bars.where(F.col("interval") == F.lit(base_interval))


def resample(bars: DataFrame, labels, base_interval: str = BASE_INTERVAL) -> DataFrame:
    """Derived bars for every label in ``labels`` from unique, NaN-free base bars."""
    labels = check_targets([labels] if isinstance(labels, str) else labels)
    buckets = resample_buckets(base_only(bars, base_interval), labels)
    return canonical_layout(drop_incomplete(buckets))


def with_year(bars: DataFrame) -> DataFrame:
    """Add the partition ``year``: the UTC year of ``open_time`` (a week files
    under the year of its Monday)."""
    return bars.withColumn("year", utc_year("open_time"))


def incomplete_buckets(bars: DataFrame, label: str = "1h",
                       base_interval: str = BASE_INTERVAL) -> DataFrame:
    """Non-empty buckets that yield no bar, with the OHLC fields that are missing."""
    labels = check_targets([label])
    buckets = resample_buckets(base_only(bars, base_interval), labels)
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in OHLC]), lambda x: x.isNotNull())
    cond = F.lit(False)
    for c in OHLC:
        cond = cond | F.col(c).isNull()
    return buckets.where(cond).select(
        "symbol", F.col("target").alias("interval"), F.col("bucket").alias("open_time"),
        F.col("bars").cast("long").alias("bars"), missing.alias("missing"))
