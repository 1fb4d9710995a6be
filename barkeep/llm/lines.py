"""Boilerplate lines: drop lines whose template recurs across documents.

Lines are parsed like log messages, by a tree of fixed depth. A line's leaf is its
number of tokens and its first ``LEADING`` tokens, where tokens with a digit (numbers,
dates, addresses, versions) count as a variable field. Lines of a leaf that vary in other
fields too are generalised: the template keeps, at every place, the token of more than
half of the leaf's distinct lines, and a line belongs to it when at least ``alike`` of its tokens
agree, and more than half of those after the leading ones, which agree in the whole leaf. Any other line is a template of its own, up to its variable fields.

A leaf can hold several templates, so each line is also generalised by itself: its tokens are
left out one after another, the rarest in the leaf first, as long as enough remain. Lines that
differ in a field meet in the form without it. Only distinct lines are generalised, so a frequent
line weighs no more than others.

Templates found in at least ``least_documents`` documents are dropped everywhere, the first time included.

Lines are parsed once. Tokens are compared only in leaves with enough documents, and there once
per distinct line. All counts aggregate partially first, so a line in a third of all documents
costs no more than others, and a very long line no more than its words in short ones. Copies of
whole documents make their lines recur; remove copies first.

Lines end at a line feed. Blank lines are neither counted nor dropped. Null texts count as
empty. Documents that repeat an id count as one document, and a line dropped in one of them
is dropped in all. Input columns named like a result column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barkeep.llm.corpus import WORD, read_documents, saved, whole_text

LEADING = 4
LEAST_DOCUMENTS = 5
ALIKE = 0.7
FIELD = "<*>"


def _tokens(line: str) -> Column:
    """The words of a line, those with a digit as one variable field."""
    words = F.regexp_extract_all(line, F.lit(WORD), F.lit(0))
    fields = F.transform(words, lambda word: F.when(word.rlike("[0-9]"), FIELD).otherwise(word))
    return F.when(F.col(line).rlike("[0-9]"), fields).otherwise(words)


def _parsed_lines(texts: DataFrame) -> DataFrame:
    """Every line with a word: id, place, leaf, own (hash of the line up to its fields) and the line."""
    return (texts.select("id", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
            .select("id", "place", "line", _tokens("line").alias("tokens")).where(F.size("tokens") > 0)
            .select("id", "place", F.xxhash64(F.size("tokens"), F.slice("tokens", 1, LEADING)).alias("leaf"),
                    F.xxhash64("tokens").alias("own"), "line"))


def _in_documents(lines: DataFrame, key: str, least: int) -> DataFrame:
    """Values of ``key`` found in at least ``least`` documents."""
    return (lines.select(key, "id").distinct().groupBy(key).agg(F.count("*").alias("documents"))
            .where(F.col("documents") >= least).select(key))


def _belongs(agreeing: Column, size: Column, alike: float) -> Column:
    """Whether so many agreeing tokens of ``size``, the leading ones included, make a line part of a template."""
    return (agreeing / size >= alike) & (2 * (agreeing - LEADING) > size - LEADING)


def _templates(kinds: DataFrame, alike: float) -> DataFrame:
    """The templates of each distinct line, as (own, template), from the columns leaf, own and tokens.

    A form without the rarest tokens is a running sum over the others' hashes, so a line costs no more than
    its length. The leading tokens occur in all lines of a leaf; the highest count in a line is thus the
    number of distinct lines in its leaf, and tokens above half of it are the majority's.
    """
    parts = kinds.select("leaf", "own", F.size("tokens").alias("size"), F.posexplode(
        F.transform("tokens", lambda token, at: F.xxhash64(at, token))).alias("at", "part"))
    votes = parts.groupBy("leaf", "part").agg(F.count("*").alias("votes")).where("votes > 1")
    common_first = Window.partitionBy("own").orderBy(F.desc("votes"), "at")
    forms = (parts.join(votes, ["leaf", "part"])
             .select("leaf", "own", "size", "votes", F.row_number().over(common_first).alias("n"),
                     F.first("votes").over(common_first).alias("lines"),
                     F.bit_xor("part").over(common_first.rowsBetween(Window.unboundedPreceding, 0)).alias("form"))
             .where(_belongs(F.col("n"), F.col("size"), alike)))
    by_majority = F.when(2 * F.col("votes") > F.col("lines"), F.col("leaf"))
    without_rarest = F.when(F.col("n") < F.col("size"), F.xxhash64("leaf", "form"))
    return (forms.select("own", F.explode(F.array(by_majority, without_rarest)).alias("template"))
            .where("template IS NOT NULL").distinct())


def _recurring_lines(busy: DataFrame, templates: DataFrame, least: int) -> DataFrame:
    """Distinct lines (own) that recur, by themselves or by a template.

    A template of a line that recurs by itself recurs too, so only the templates of rare lines need counting.
    """
    frequent = saved(_in_documents(busy, "own", least), "frequent-lines")
    rare = busy.select("id", "own").join(frequent, "own", "left_anti").join(templates, "own")
    recurring = templates.join(frequent, "own").select("template").union(_in_documents(rare, "template", least)).distinct()
    return frequent.union(templates.join(recurring, "template", "left_semi").select("own")).distinct()


def drop_recurring_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, alike: float = ALIKE,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, n_lines, n_dropped and the kept_text."""
    texts = docs.select(F.col(id_column).alias("id"), whole_text(F.col(text_column)).alias("text"))
    lines = saved(_parsed_lines(texts), "parsed-lines")
    busy = lines.join(saved(_in_documents(lines, "leaf", least_documents), "line-leaves"), "leaf")
    kinds = saved(busy.select("leaf", "own", _tokens("line").alias("tokens")).distinct(), "distinct-lines")
    templates = saved(_templates(kinds, alike), "line-templates")
    recurring = saved(_recurring_lines(busy, templates, least_documents), "recurring-lines")
    dropped = lines.join(recurring, "own").groupBy(F.col("id").alias("of_id")).agg(F.collect_set("place").alias("dropped"))
    solid = F.size(F.filter("lines", lambda line: line.rlike(WORD)))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.array_join(F.transform(places, lambda place: F.get("lines", place)), "\n")
    return (texts.join(dropped, F.col("id").eqNullSafe(F.col("of_id")), "left")
            .select("id", "text", F.split("text", "\n", -1).alias("lines"), "dropped")
            .select(F.col("id").alias(id_column), solid.cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("kept_text")))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of every document are boilerplate, and a digest of the text without them."""
    cleaned = drop_recurring_lines(read_documents(spark, tables_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
