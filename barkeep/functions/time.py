"""Epoch-millisecond time expressions.

Every expression here is pure integer or date arithmetic on ``open_time``
(epoch milliseconds, UTC), so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
WEEK_MS = 604_800_000
# 1970-01-01 was a Thursday; Monday-start weeks are offset by four days.
MONDAY_OFFSET_MS = 345_600_000

# Fixed widths of interval labels, in milliseconds. Calendar labels such as
# 1mo, 1yr or 1M have no fixed width.
INTERVAL_WIDTHS_MS = {
    "1s": 1_000,
    "1m": 60_000,
    "3m": 180_000,
    "5m": 300_000,
    "10m": 600_000,
    "15m": 900_000,
    "30m": 1_800_000,
    "1h": 3_600_000,
    "2h": 7_200_000,
    "4h": 14_400_000,
    "6h": 21_600_000,
    "8h": 28_800_000,
    "12h": 43_200_000,
    "1d": 86_400_000,
    "3d": 259_200_000,
    "1w": 604_800_000,
}

# Derived intervals the archive can maintain, with their bucket rule:
# epoch-aligned widths, UTC days, Monday-start weeks, months and years.
DERIVED_RULES = {
    "5m": ("fixed", 300_000),
    "10m": ("fixed", 600_000),
    "30m": ("fixed", 1_800_000),
    "1h": ("fixed", 3_600_000),
    "1d": ("fixed", DAY_MS),
    "1w": ("week", None),
    "1mo": ("month", None),
    "1yr": ("year", None),
}
DERIVED_LABELS = tuple(DERIVED_RULES)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(t, width_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_ms`` holding ``t``."""
    t = _col(t)
    return t - F.pmod(t, F.lit(width_ms))


def utc_date(t) -> Column:
    """UTC calendar date of epoch-ms ``t`` (zone independent)."""
    t = _col(t)
    days = ((t - F.pmod(t, F.lit(DAY_MS))) / F.lit(DAY_MS)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(t) -> Column:
    """UTC calendar year of epoch-ms ``t``."""
    return F.year(utc_date(t))


def _date_start_ms(d: Column) -> Column:
    return F.unix_date(d).cast("long") * F.lit(DAY_MS)


def bucket_start(label: str, t="open_time") -> Column:
    """Bucket start (epoch ms) of derived interval ``label`` for ``t``."""
    if label not in DERIVED_RULES:
        raise ValueError(f"unsupported derived interval: {label!r}")
    kind, width = DERIVED_RULES[label]
    t = _col(t)
    if kind == "fixed":
        return floor_to(t, width)
    if kind == "week":
        return t - F.pmod(t - F.lit(MONDAY_OFFSET_MS), F.lit(WEEK_MS))
    unit = "month" if kind == "month" else "year"
    return _date_start_ms(F.trunc(utc_date(t), unit))


def interval_width(label) -> Column:
    """Fixed width in ms of an interval label column; NULL for calendar labels."""
    pairs = []
    for name, width in INTERVAL_WIDTHS_MS.items():
        pairs += [F.lit(name), F.lit(width)]
    return F.try_element_at(F.create_map(*pairs), _col(label))


def required_width(label) -> Column:
    """Like :func:`interval_width`, but fails the job for a label without width."""
    label = _col(label)
    width = interval_width(label)
    return F.when(width.isNotNull(), width).otherwise(
        F.raise_error(F.concat(F.lit("interval has no fixed width: "), F.coalesce(label, F.lit("NULL"))))
    ).cast("long")


def epoch_ms_to_ts(t) -> Column:
    """Instant of epoch-ms ``t`` as a TIMESTAMP."""
    return F.timestamp_millis(_col(t))


def ts_to_epoch_ms(ts) -> Column:
    """Epoch milliseconds of a TIMESTAMP instant."""
    return F.unix_millis(_col(ts))
