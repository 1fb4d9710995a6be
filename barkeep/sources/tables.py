"""Read the job's input tables with fixed schemas.

Tables live as ``<tables_dir>/<name>.parquet``. Schemas are always given, never
inferred, so a column such as ``interval`` can never be read as a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.schema import BAR_COLUMNS, BAR_KEY, MEASURES, TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table by name with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def nan_to_null(df: DataFrame, columns=MEASURES) -> DataFrame:
    """Read NaN measures as NULL: both mean missing."""
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in columns})


def collapse_copies(bars: DataFrame) -> DataFrame:
    """One row per bar key.

    Rows that agree on (symbol, interval, open_time) are exact copies (replayed
    writes), so any one of them stands for the key. This is a hash aggregate on
    the full key with a map-side partial step: it spreads evenly even when one
    market holds a large share of the rows.
    """
    return bars.dropDuplicates(list(BAR_KEY))


def stored_bars(bars: DataFrame) -> DataFrame:
    """Stored base bars as every query sees them: copies collapsed, NaN as NULL."""
    return collapse_copies(nan_to_null(bars.select(*BAR_COLUMNS)))


def read_stored_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_bars(read_table(spark, tables_dir, "candles"))


def enabled_targets(targets: DataFrame) -> DataFrame:
    """Labels of the enabled derived intervals."""
    return targets.where(F.col("enabled")).select("label").distinct()


def collect_enabled_targets(targets: DataFrame) -> list[str]:
    """Enabled labels as a small sorted list (the settings table does not grow)."""
    return sorted(r["label"] for r in enabled_targets(targets).collect())
