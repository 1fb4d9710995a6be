"""Exact duplicates: equal texts, with heavy groups resolved before the shuffle.

A few texts may make up a third of a corpus, so grouping every row by its digest
would send that share to single tasks. A Misra-Gries style frequent-items sketch
(merged across partitions, bounded in size) names the digests that may be
frequent. Their exact sizes and smallest ids come from an aggregate and are
broadcast: at most ``tracked`` rows. Copies of a frequent text are settled where
they are read; only the remaining rows are shuffled by digest, and by the
sketch's error bound no group among them holds more than about
``rows / tracked`` rows.

Texts are equal when they are identical after each run of ASCII white space is
replaced by one space. Null counts as the empty text. Of equal texts the row with
the smallest id stays (null ids last); of repeated rows with that id, one stays.
Input columns named like a result column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barkeep.llm.corpus import SPACE, read_documents, saved, whole_text

TRACKED = 4096

# One row per document with the copy that stays, for tables that fit one machine.
EXACT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space as one space."""
    return F.sha2(F.regexp_replace(whole_text(text), SPACE + "+", " "), 256)


def heavy_winners(digests: DataFrame, tracked: int = TRACKED) -> DataFrame:
    """Size and smallest id of the frequent digests, at most ``tracked`` rows.

    ``digests`` has the columns id and text_sha256.
    """
    frequent = (digests.agg(F.expr(f"approx_top_k(text_sha256, {tracked}, {4 * tracked})").alias("top"))
                .select(F.inline("top").alias("text_sha256", "estimate"))
                .where(F.col("estimate") > 1).select("text_sha256"))
    return (digests.join(F.broadcast(frequent), "text_sha256")
            .groupBy("text_sha256").agg(F.min("id").alias("heavy_id"), F.count("*").alias("heavy_size"))
            .where(F.col("heavy_size") > 1))


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                tracked: int = TRACKED) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and text_sha256."""
    digests = saved(docs.select(F.col(id_column).alias("id"), text_digest(F.col(text_column)).alias("text_sha256")),
                    "digests")
    winners = saved(heavy_winners(digests, tracked), "heavy-digests")
    marked = digests.join(F.broadcast(winners), "text_sha256", "left")
    settled = F.col("heavy_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("heavy_id"))
    copies = marked.where(settled).select(
        "id", F.col("heavy_id").alias("keep_id"), F.col("heavy_size").alias("group_size"),
        F.lit(False).alias("kept"), "text_sha256")
    group = Window.partitionBy("text_sha256")
    rest = marked.where(~settled).select(
        "id", F.min("id").over(group).alias("keep_id"),
        F.coalesce("heavy_size", F.count("*").over(group)).alias("group_size"),
        (F.row_number().over(group.orderBy(F.col("id").asc_nulls_last())) == 1).alias("kept"), "text_sha256")
    return copies.unionByName(rest).withColumnRenamed("id", id_column)


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                tracked: int = TRACKED) -> DataFrame:
    """The documents with one row of each group of equal texts, columns unchanged."""
    hashed = docs.withColumn("_digest", text_digest(F.col(text_column)))
    winners = saved(heavy_winners(saved(hashed.select(F.col(id_column).alias("id"),
                                                      F.col("_digest").alias("text_sha256")), "digests"), tracked),
                    "heavy-digests").select(F.col("text_sha256").alias("_digest"), F.col("heavy_id").alias("_heavy_id"))
    order = Window.partitionBy("_digest").orderBy(F.col(id_column).asc_nulls_last())
    return (hashed.join(F.broadcast(winners), "_digest", "left")
            .where(F.col("_heavy_id").isNull() | F.col(id_column).eqNullSafe(F.col("_heavy_id")))
            .withColumn("_place", F.row_number().over(order)).where("_place = 1")
            .select(*docs.columns))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of each text in ``documents`` stays, for every document."""
    return copy_groups(read_documents(spark, tables_dir).select("doc_id", "text"))
