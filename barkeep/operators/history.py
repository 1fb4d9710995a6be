"""What the archive held at any moment, and how markets moved together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.operators.versions import LANDED_PRECEDENCE, union_versions
from barkeep.schema import BAR_KEY, VALUE_COLUMNS

HOUR_MS = 3_600_000


def bar_history(stored: DataFrame, decoded: DataFrame) -> DataFrame:
    """Every state of every bar while pages landed, as spans of time with equal values.

    At any moment the current bar is the highest version landed by then; the stored row
    comes before all of them. ``version`` numbers a key's spans; ``valid_from`` is null
    for the stored row and ``valid_to`` for the span that still holds. The windows
    shuffle on the full bar key, so a dominant market spreads evenly.
    """
    by_time = Window.partitionBy(*BAR_KEY).orderBy(F.col("landed_at").asc_nulls_first())
    # Pages landing at the same instant are peers in this frame, so they take effect together.
    landed_by_then = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = F.struct((F.col("source") == "incoming").alias("landed"), *LANDED_PRECEDENCE,
                      F.struct(*VALUE_COLUMNS).alias("bar"))
    current = (union_versions(stored, decoded).select(*BAR_KEY, "landed_at", F.max(ranked).over(landed_by_then)["bar"].alias("bar"))
               .dropDuplicates([*BAR_KEY, "landed_at"]))
    changed = current.withColumn("before", F.lag("bar").over(by_time)).where(~F.col("bar").eqNullSafe(F.col("before")))
    return changed.select(*BAR_KEY, F.row_number().over(by_time).cast("long").alias("version"),
                          F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(by_time).alias("valid_to"), "bar.*")


def return_correlations(hourly: DataFrame) -> DataFrame:
    """Correlation of the hourly returns of every two markets, over the hours that both have.

    A return needs a bar for the hour just before, with a close other than 0. Markets
    meet by hour; the sums of each pair aggregate partially before the shuffle.
    """
    in_order = Window.partitionBy("symbol").orderBy("open_time")
    before = F.when((F.lag("open_time").over(in_order) == F.col("open_time") - HOUR_MS) & (F.lag("close").over(in_order) != 0),
                    F.lag("close").over(in_order))
    returns = (hourly.select("symbol", "open_time", (F.col("close") / before - 1).alias("change"))
               .where(F.col("change").isNotNull()))
    a = returns.select(F.col("symbol").alias("symbol_a"), "open_time", F.col("change").alias("x"))
    b = returns.select(F.col("symbol").alias("symbol_b"), "open_time", F.col("change").alias("y"))
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    return (a.join(b, "open_time").where(F.col("symbol_a") < F.col("symbol_b")).groupBy("symbol_a", "symbol_b")
            .agg(F.count("*").alias("hours"), F.when(varies, F.try_divide(
                F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))).alias("correlation"))
            .where(F.col("hours") >= 2))
