"""Competing versions of bars: landed copies, stored rows and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.schema import BAR_COLUMNS, BAR_KEY, VALUE_COLUMNS
from barkeep.sources.archive import winners

LANDED_PRECEDENCE = ("batch_seq", "landed_at", "page_id", "position")


def upstream_view(decoded: DataFrame) -> DataFrame:
    """The winning landed version of every bar key.

    Among versions of one (symbol, interval, open_time) the winner has the
    highest batch_seq, then the latest landed_at, then the highest page_id,
    then the latest position. page_id is unique and position unique within a
    page, so the order is total and the result does not depend on page order;
    an exact replay of a page never changes a value. The window shuffles on
    the full bar key, which spreads evenly even for a dominant market.
    """
    return winners(decoded, BAR_KEY, LANDED_PRECEDENCE).select(*BAR_COLUMNS, "page_id", "batch_seq")


def union_versions(stored: DataFrame, decoded: DataFrame) -> DataFrame:
    """Stored rows and decoded incoming rows in one table, nothing merged.

    Stored rows carry source 'stored' and NULL precedence; incoming rows carry
    'incoming' and their page_id, position, batch_seq and landed_at.
    """
    s = stored.select(*BAR_COLUMNS).withColumns({
        "source": F.lit("stored"),
        "page_id": F.lit(None).cast("long"),
        "position": F.lit(None).cast("int"),
        "batch_seq": F.lit(None).cast("long"),
        "landed_at": F.lit(None).cast("timestamp"),
    })
    i = decoded.select(*BAR_COLUMNS, F.lit("incoming").alias("source"),
                       "page_id", "position", "batch_seq", "landed_at")
    return s.unionByName(i)


def corrections(stored: DataFrame, upstream: DataFrame) -> DataFrame:
    """Winning landed bars that are new to the archive or differ from it.

    Doubles compare exactly and NULL equals NULL. ``changed_columns`` lists
    the differing value columns in stored order (empty for new keys).
    """
    # Only stored rows with a landed version matter: a left-semi join on the
    # key, which Spark can run by broadcasting the landed keys when they are
    # small, keeps the comparison from shuffling the whole store.
    candidates = stored.join(upstream.select(*BAR_KEY), list(BAR_KEY), "left_semi")
    s = candidates.select(*BAR_KEY, *[F.col(c).alias(f"s_{c}") for c in VALUE_COLUMNS],
                          F.lit(True).alias("_stored"))
    joined = upstream.select(*BAR_COLUMNS).join(s, list(BAR_KEY), "left")
    diffs = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in VALUE_COLUMNS]),
        lambda x: x.isNotNull())
    kind = F.when(F.col("_stored").isNull(), F.lit("new")).when(F.size(diffs) > 0, F.lit("changed"))
    return (joined.select(*BAR_KEY, kind.alias("kind"),
                          F.when(F.col("_stored").isNull(), F.array().cast("array<string>"))
                          .otherwise(diffs).alias("changed_columns"))
            .where(F.col("kind").isNotNull()))


def replayed_pages(pages: DataFrame) -> DataFrame:
    """Sets of pages whose payload text is byte-for-byte equal (replayed fetches).

    Pages are grouped by (symbol, interval, SHA-256 digest, length) with
    partial aggregates, so no payload moves for the grouping. Each page of a
    group of two or more is then compared exactly with the group's first page:
    payloads travel only in joins on the unique page_id and in one join of
    members to their group's representative, where AQE splits a group that
    holds a large share of all pages. Pages that differ from the
    representative despite an equal digest form their own sets by text.
    NULL payloads are never copies.
    """
    group = ["symbol", "interval", "_digest", "_n_chars"]
    digested = (pages.where(F.col("payload").isNotNull())
                .select("page_id", "symbol", "interval",
                        F.sha2(F.col("payload"), 256).alias("_digest"),
                        F.length("payload").alias("_n_chars")))
    reps = (digested.groupBy(*group).agg(F.min("page_id").alias("_rep"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).drop("_n"))
    members = digested.join(reps, group)
    texts = pages.select("page_id", "payload")
    rep_texts = texts.select(F.col("page_id").alias("_rep"), F.col("payload").alias("_rep_payload"))
    compared = (members.join(texts, "page_id")
                .join(reps.join(rep_texts, "_rep").select(*group, "_rep_payload"), group)
                .withColumn("_same", F.col("payload") == F.col("_rep_payload")))
    agreeing = (compared.where(F.col("_same"))
                .groupBy("symbol", "interval", "_rep")
                .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("page_id")).alias("page_ids"))
                .select("symbol", "interval", F.col("_rep").alias("first_page_id"), "copies", "page_ids"))
    colliding = (compared.where(~F.col("_same"))
                 .groupBy("symbol", "interval", "payload")
                 .agg(F.min("page_id").alias("first_page_id"), F.count(F.lit(1)).alias("copies"),
                      F.array_sort(F.collect_list("page_id")).alias("page_ids"))
                 .drop("payload"))
    return agreeing.unionByName(colliding).where(F.col("copies") > 1)


def apply_batch(stored: DataFrame, decoded: DataFrame) -> DataFrame:
    """Bars after a batch is applied with last-write-wins: the winning incoming
    version of a key replaces the stored row whole; other stored rows stay.

    The same merge the archive's upsert performs, as a pure DataFrame.
    """
    s = stored.select(*BAR_COLUMNS).withColumns({
        "source_rank": F.lit(0),
        "batch_seq": F.lit(None).cast("long"),
        "landed_at": F.lit(None).cast("timestamp"),
        "page_id": F.lit(None).cast("long"),
        "position": F.lit(None).cast("int"),
    })
    i = decoded.select(*BAR_COLUMNS, F.lit(1).alias("source_rank"), "batch_seq", "landed_at", "page_id", "position")
    return winners(s.unionByName(i), BAR_KEY, ("source_rank",) + LANDED_PRECEDENCE).select(*BAR_COLUMNS)
