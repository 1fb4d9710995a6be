"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed pseudo-random place in [0, 2^36). A source's share is
met by whole passes over the source plus the documents below a threshold, so a
larger budget always takes a superset of what a smaller one takes. The threshold
comes from a histogram of sizes by source and leading place bits; the bucket that
crosses the budget is split by the next bits, and so on. Each histogram has at
most ``sources * 4096`` rows, and only three of them are needed. The last bucket
holds one place; it is taken when that comes nearer to the budget.

Documents sharing an id share a place. A null text has size 0; a null source is a
source of its own, ordered last. Input columns named like a result column are
replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barkeep.llm.corpus import read_documents, saved, word_count

LEVEL_BITS = 12
LEVELS = 3
PLACES = 1 << (LEVEL_BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most_passes: int = 3) -> DataFrame:
    """Target of each source from the columns source and source_size.

    Sources in code point order (null last) take ``weights`` in turn and share the
    sum of all sizes. A target stops at ``most_passes`` times its source's size; the
    excess is shared again by weight among the others. Sorted by size per weight,
    the capped sources come first, so running sums give the common level at once.
    The input has one row per source, not per document.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int")
    weighed = (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
               .withColumn("cap", F.lit(float(most_passes)) * F.col("source_size")))
    everything = Window.partitionBy()
    before = (Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    free = F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))
    return (weighed.withColumn("level", level)
            .withColumn("common", F.min_by(free, F.when(free.isNotNull(), F.col("cap") / F.col("weight"))).over(everything))
            .select("source", "source_size",
                    F.least(F.col("cap"), F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))).alias("target")))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source: whole passes and the place below which one more copy is taken."""
    found = targets.select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("passes"),
        F.lit(0).cast("long").alias("threshold")).withColumn(
        "left", F.col("target") - F.col("passes") * F.col("source_size"))
    for level in range(1, LEVELS + 1):
        width = 1 << (LEVEL_BITS * (LEVELS - level))
        parent = width << LEVEL_BITS
        known = found.withColumnRenamed("source", "of")
        inside = sized if level == 1 else sized.join(
            known, F.col("source").eqNullSafe(F.col("of"))
            & (F.col("place") >= F.col("threshold")) & (F.col("place") < F.col("threshold") + parent), "left_semi")
        buckets = (inside.groupBy("source", F.floor(F.col("place") / width).alias("bucket"))
                   .agg(F.sum("size").alias("held")))
        upto = Window.partitionBy("source").orderBy("bucket")
        crossing = (buckets.withColumn("upto", F.sum("held").over(upto)).withColumnRenamed("source", "in_source")
                    .join(known, F.col("in_source").eqNullSafe(F.col("of")))
                    .where(F.col("upto") > F.col("left"))
                    .groupBy("in_source").agg(F.min_by(F.struct("bucket", (F.col("upto") - F.col("held")).alias("below"),
                                                                "held"), F.col("bucket")).alias("cross")))
        crossed = F.col("cross").isNotNull()
        left = F.col("left") - F.col("cross.below")
        place = F.col("cross.bucket") * width
        if level == LEVELS:
            place = place + F.when(2 * left >= F.col("cross.held"), width).otherwise(0)
        found = saved(
            found.join(crossing, F.col("source").eqNullSafe(F.col("in_source")), "left").select(
                "source", "source_size", "target", "passes",
                F.when(crossed, place).otherwise(F.col("threshold")).cast("long").alias("threshold"),
                F.when(crossed, left).otherwise(F.col("left")).alias("left")), "mix-thresholds")
    return found


def _place(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit("mix")), F.lit(PLACES))


def mix_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_passes: int = 3, id_column: str = "doc_id",
             text_column: str = "text", source_column: str = "source") -> tuple[DataFrame, DataFrame]:
    """Sizes of the documents (id, source, size, place), and what the mix takes of each source."""
    sized = saved(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                              word_count(F.col(text_column)).alias("size"), _place(F.col(id_column)).alias("place")),
                  "mix-sizes")
    sizes = saved(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    plan = _thresholds(sized, source_targets(sizes, weights, most_passes))
    return sized, plan.select(F.col("source").alias("_of"), "source_size", "target", "passes", "threshold")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_passes: int = 3,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """One row per document: its id, size, source_size, target, copies and taken."""
    sized, plan = mix_plan(docs, weights, most_passes, id_column, text_column, source_column)
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("_of")))
            .withColumn("copies", F.col("passes") + (F.col("place") < F.col("threshold")).cast("long"))
            .select(F.col("id").alias(id_column), "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def take_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_passes: int = 3, id_column: str = "doc_id",
             text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The mixed documents: each row as often as the mix takes it, columns unchanged."""
    plan = mix_plan(docs, weights, most_passes, id_column, text_column, source_column)[1].select(
        "_of", F.col("passes").alias("_passes"), F.col("threshold").alias("_threshold"))
    copies = F.col("_passes") + (_place(F.col(id_column)) < F.col("_threshold")).cast("long")
    return (docs.join(plan, F.col(source_column).eqNullSafe(F.col("_of")))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
            .select(*docs.columns))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    return mix_sources(read_documents(spark, tables_dir).select("doc_id", "source", "text"))
