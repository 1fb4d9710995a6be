"""Quality rules: text statistics and robust multivariate outliers.

Each document gets counts of its words, symbols, repeated lines and repeated
three-word windows. Texts with under 50 words, or with more than half of their words
in repeated windows, fail outright. The others are judged as vectors of transformed
statistics: for every language and source, the minimum covariance determinant
estimate (the mean and covariance of the most compact half of the documents) is
found by concentration steps, and documents far from it by Mahalanobis distance are
rejected. Half of a group could be junk without moving the estimate.

The estimate starts from two robust guesses, scaled medians and the covariance of
directions from the median, and keeps the one that ends with the smaller
determinant. A small ridge on the variances keeps a statistic that is constant in a
group from rejecting every document that differs slightly. A few documents say little
about their group, so every estimate is drawn towards that of all groups together, by a
weight that fades as the group grows. There is no size at which the rule changes.

Texts are read once; the steps run over a saved table of a few numbers per document
and aggregate partially before each shuffle, so a dominant source costs no more than
others. A null text has no words. Null languages and sources form groups of their
own. Input columns named like a result column are replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm.corpus import WORD, read_documents, saved, whole_text

LEAST_WORDS = 50
# Smallest standard deviation that counts as a real difference, for each feature.
SPREAD = {"word_length": 0.05, "symbols": 0.05, "repeated_lines": 0.3, "repeated_words": 0.08, "length": 0.7}
SIZE = len(SPREAD)
# Chi-square with 5 degrees of freedom exceeds this squared distance once in ten million.
FAR = 40.86
# Makes the covariance of the closest half agree with that of normal data in 5 dimensions.
CONSISTENT = 1.91
STEPS = 6
# The estimate of all groups together counts as much as so many documents of the group.
CENTRE_PRIOR = 10
SPREAD_PRIOR = 100


def _window_hashes(words: Column) -> Column:
    """A hash of every three consecutive words, by the place of the first."""
    return F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    others: tuple[str, ...] = ()) -> DataFrame:
    """Id, ``others``, n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of every document.

    Arrays that a lambda looks into are columns of an earlier select, so each is
    built once per text and not once per element.
    """
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD))
    base = ("id", *others, "n_words", "word_chars", "n_symbols", "n_dup_lines")
    windows = (docs.select(F.col(id_column).alias("id"), *others, whole_text(F.col(text_column)).alias("text"))
               .select("id", *others, F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
                       F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"), lines.alias("lines"))
               .select("id", *others, "n_symbols", F.size("words").cast("long").alias("n_words"),
                       F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       _window_hashes(F.col("words")).alias("windows")))
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    again = F.filter("placed", lambda x, k: (x["h"] == F.get("placed", k - 1)["h"]) | (x["h"] == F.get("placed", k + 1)["h"]))
    steps = F.transform("places", lambda place, k: F.least(F.get("places", k + 1) - place, F.lit(3)))
    return (windows.select(*base, F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed).alias("placed"))
            .select(*base, F.sort_array(F.transform(again, lambda x: x["i"])).alias("places"))
            .select(*base, F.coalesce(F.aggregate(steps, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")
                    .alias("n_repeat_words")))


def _features() -> Column:
    """The transformed statistics of a document, in the order of SPREAD."""
    return F.array(F.log(F.col("word_chars") / F.col("n_words")), F.log1p(10 * F.col("n_symbols") / F.col("n_words")),
                   F.log1p(F.col("n_dup_lines").cast("double")), F.col("n_repeat_words") / F.col("n_words"),
                   F.log(F.col("n_words").cast("double")))


def _inverse(matrix: str) -> Column:
    """Inverse and log determinant of a positive definite matrix stored as a flat array.

    Sweeping every pivot in turn gives the negative inverse; the pivots multiply to
    the determinant.
    """
    start = F.struct(F.col(matrix).alias("m"), F.lit(0.0).alias("log_det"))

    def sweep(state: Column, k: Column) -> Column:
        m = state["m"]
        pivot = F.get(m, k * (SIZE + 1))

        def entry(x: Column, place: Column) -> Column:
            row, column = F.floor(place / SIZE).cast("int"), place % SIZE
            on_row, on_column = row == k, column == k
            return (F.when(on_row & on_column, -1 / pivot).when(on_row | on_column, x / pivot)
                    .otherwise(x - F.get(m, row * SIZE + k) * F.get(m, k * SIZE + column) / pivot))

        return F.struct(F.transform(m, entry).alias("m"), (state["log_det"] + F.log(pivot)).alias("log_det"))

    return F.aggregate(F.array(*[F.lit(k) for k in range(SIZE)]), start, sweep,
                       lambda state: F.struct(F.transform(state["m"], lambda x: -x).alias("inverse"), state["log_det"]))


def _distance() -> Column:
    """Squared Mahalanobis distance of the vector ``v`` from the estimate joined to it."""
    off = [F.get("v", F.lit(i)) - F.get("centre", F.lit(i)) for i in range(SIZE)]
    return reduce(lambda a, b: a + b, (off[i] * off[j] * F.get("inverse", F.lit(i * SIZE + j)) * (2 if i < j else 1)
                                       for i in range(SIZE) for j in range(i, SIZE)))


def _estimates(moments: DataFrame, scale: float) -> DataFrame:
    """Inverse and log determinant from the columns cell, start, size, centre and the s_i_j of a covariance."""
    covariance = F.array(*[F.col(f"s_{min(i, j)}_{max(i, j)}") for i in range(SIZE) for j in range(SIZE)])
    ridge = F.array(*[F.lit(spread ** 2 if i == j else 0.0) for i, spread in enumerate(SPREAD.values())
                      for j in range(SIZE)])
    scaled = moments.withColumn("ridged", F.zip_with(covariance, ridge, lambda x, r: x * scale + r))
    return saved(scaled.withColumn("swept", _inverse("ridged"))
                 .select("cell", "start", "size", "centre", F.col("ridged").alias("covariance"), "swept.inverse", "swept.log_det"),
                 "quality-estimates")


def _matrix(entry: Callable[[int, int], Column]) -> list[Column]:
    """The upper half of a symmetric matrix as columns s_i_j."""
    return [entry(i, j).alias(f"s_{i}_{j}") for i in range(SIZE) for j in range(i, SIZE)]


def compact_estimates(points: DataFrame, steps: int = STEPS) -> DataFrame:
    """The most compact half of every cell, as (cell, size, centre, covariance).

    ``points`` has the columns cell and v, an array of features.
    """
    at = [F.get("v", F.lit(i)) for i in range(SIZE)]
    medians = saved(points.groupBy("cell").agg(F.array(*[F.percentile_approx(x, 0.5) for x in at]).alias("centre")),
                    "quality-medians")
    off = [F.get("v", F.lit(i)) - F.get("centre", F.lit(i)) for i in range(SIZE)]
    scaled = [off[i] / spread for i, spread in enumerate(SPREAD.values())]
    reach = 1 + reduce(lambda a, b: a + b, (x * x for x in scaled))
    centred = points.join(medians, "cell")
    spreads = centred.groupBy("cell").agg(
        F.count("*").alias("size"), F.first("centre").alias("centre"),
        F.array(*[F.percentile_approx(F.abs(x), 0.5) for x in off]).alias("mad"),
        *_matrix(lambda i, j: F.avg(off[i] * off[j] / reach)))
    zero = F.lit(0.0)
    medians_start = spreads.select("cell", F.lit(0).alias("start"), "size", "centre", *_matrix(
        lambda i, j: F.pow(1.4826 * F.get("mad", F.lit(i)), 2) if i == j else zero))
    directions_start = spreads.drop("mad").withColumn("start", F.lit(1))
    found = _estimates(medians_start.unionByName(directions_start), 1.0)
    for _ in range(steps):
        measured = points.join(found, "cell").select("cell", "start", "v", _distance().alias("d"))
        half = saved(measured.groupBy(F.col("cell").alias("of_cell"), F.col("start").alias("of_start"))
                     .agg(F.percentile_approx("d", 0.5, F.lit(10000)).alias("half")), "quality-halves")
        closest = measured.join(half, (F.col("cell") == F.col("of_cell")) & (F.col("start") == F.col("of_start"))
                                & (F.col("d") <= F.col("half")))
        moments = closest.groupBy("cell", "start").agg(
            F.count("*").alias("size"),
            F.array(*[F.avg(x) for x in at]).alias("centre"),
            *_matrix(lambda i, j: F.covar_pop(at[i], at[j])))
        found = _estimates(moments, CONSISTENT)
    best = F.min_by(F.struct("size", "centre", "covariance"), F.struct("log_det", "start"))
    return found.groupBy("cell").agg(best.alias("best")).select("cell", "best.*")


def steadied_estimates(estimates: DataFrame, centre_prior: float = CENTRE_PRIOR,
                       spread_prior: float = SPREAD_PRIOR) -> DataFrame:
    """Estimates drawn towards that of all cells together, as (cell, centre, inverse).

    All cells together have the mean of the centres, weighted by size, and the mean of
    the covariances plus the spread of the centres.
    """
    centre = [F.get("centre", F.lit(i)) for i in range(SIZE)]

    def mean(x: Column) -> Column:
        return F.sum(F.col("size") * x) / F.sum("size")

    row = estimates.agg(*[mean(x).alias(f"c_{i}") for i, x in enumerate(centre)], *_matrix(
        lambda i, j: mean(F.get("covariance", F.lit(i * SIZE + j)) + centre[i] * centre[j]))).first()
    if row["c_0"] is None:  # no cells
        return estimates.select("cell", "centre", F.col("covariance").alias("inverse"))
    middle = [row[f"c_{i}"] for i in range(SIZE)]
    spread = [row[f"s_{min(i, j)}_{max(i, j)}"] - middle[i] * middle[j] for i in range(SIZE) for j in range(SIZE)]

    def drawn(own: str, common: list[float], prior: float) -> Column:
        return F.zip_with(own, F.array(*[F.lit(x) for x in common]),
                          lambda x, y: (F.col("size") * x + prior * y) / (F.col("size") + prior))

    return (estimates.select("cell", drawn("centre", middle, centre_prior).alias("centre"),
                             drawn("covariance", spread, spread_prior).alias("drawn"))
            .select("cell", "centre", _inverse("drawn")["inverse"].alias("inverse")))


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
                  source_column: str = "source", far: float = FAR) -> DataFrame:
    """One row per document: its id, statistics, base_failed, distance (null if base_failed) and kept."""
    group = F.to_json(F.struct(F.col(lang_column).alias("lang"), F.col(source_column).alias("source")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = saved(text_statistics(docs.withColumn("_group", group), id_column, text_column, ("_group",))
                   .withColumn("base_failed", failed), "quality-statistics")
    vectors = judged.where(~F.col("base_failed")).withColumnRenamed("_group", "cell").withColumn("v", _features())
    compact = saved(compact_estimates(vectors.select("cell", "v")), "quality-compact")
    estimates = saved(steadied_estimates(compact), "quality-steadied")
    statistics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    passed = vectors.join(estimates, "cell").select("id", *statistics, _distance().alias("distance"))
    below = judged.where("base_failed").select("id", *statistics, F.lit(None).cast("double").alias("distance"))
    return (passed.unionByName(below)
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= far))
            .withColumnRenamed("id", id_column))


def keep_good(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
              source_column: str = "source") -> DataFrame:
    """The documents that pass the quality rules, columns unchanged.

    Rows are matched by a hash of id and text, so missing and repeated ids do no harm.
    """
    keyed = docs.withColumn("_key", F.xxhash64(id_column, text_column))
    rejected = (judge_quality(keyed, "_key", text_column, lang_column, source_column).where(~F.col("kept"))
                .select(F.col("_key").alias("_rejected")))
    return keyed.join(rejected, F.col("_key") == F.col("_rejected"), "left_anti").select(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and verdict for every document."""
    return judge_quality(read_documents(spark, tables_dir))
