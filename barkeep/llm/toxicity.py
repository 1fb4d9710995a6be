"""Toxicity scores from class-conditional Kneser-Ney models.

An expression is any five bytes in a row, so that parts of words count too. Two models,
one of toxic and one of ordinary text, give each expression a probability: its
discounted share of the class's own counts, plus what the discount leaves over times a
backoff probability that both share. The backoff comes from the whole corpus and counts
before how many different bytes an expression occurs, not how often. An expression that
one class never shows is thus judged by how usual it is in general. Where no labelled text
shows it, the backoff cancels out and the difference of its log-likelihoods is the same for
all such expressions. The trained model is that one number and the differences of the
expressions in labelled texts, exactly; ``sample`` bounds how many there are.

A text is scored by that difference per character: over the whole text, and over its
most telling words, so that a few expressions in a long text still show. A logistic
curve through these values gives the score.

Labels are learned from at most ``sample`` documents of each class, chosen by a hash of
the id; all counts shared by the classes cover every document. Labels and ids are never
inputs of a score. Null texts count as empty and get the score of a text with no
evidence. Input columns named like a result column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm.corpus import read_documents, saved, whole_text
from barkeep.llm.word_hashes import BASE, BLANK, text_slices
from barkeep.sources.tables import table_path

ORDER = 5
DISCOUNT = 0.75
SAMPLE = 20_000
TOP_WORDS = 3
FEATURES = ("whole_text", "top_word", "top_words")

# Lower-case letters, and every white space as one blank.
FOLDED = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
FOLDED[BLANK] = 0x20


def _folded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts after one another, each after ORDER blanks, and the place where each ends."""
    data = FOLDED[np.frombuffer(b"".join(b" " * ORDER + text for text in texts) + b" ", np.uint8)]
    return data, np.cumsum([len(text) + ORDER for text in texts])


def _spans(data: np.ndarray, length: int = ORDER) -> np.ndarray:
    """The ``length`` bytes that end at each place from ``length - 1`` on, as numbers."""
    spans = np.zeros(len(data) - length + 1, np.int64)
    for place in range(length):
        spans = (spans << 8) | data[place:len(data) - length + 1 + place]
    return spans


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (toxic, text) to counts (span, toxic, n) of expressions with the byte before; toxic is -1 for documents outside the sample."""
    for batch in batches:
        for part in text_slices(batch, 1):
            kinds = part.column(0).to_numpy()
            texts = [text.encode() for text in part.column(1).to_pylist()]
            for kind in np.unique(kinds):
                spans, counts = np.unique(_spans(_folded([texts[i] for i in np.flatnonzero(kinds == kind)])[0], ORDER + 1),
                                          return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(spans), pa.array(np.full(len(spans), kind, np.int32)), pa.array(counts)], ["span", "toxic", "n"])


class Evidence:
    """A number for each of many expressions, and one for all others; looked up for whole arrays.

    Expressions lie in a table by their hash. Those that find their place taken go to a further,
    smaller table, which is asked only for such places.
    """

    def __init__(self, spans: np.ndarray, values: np.ndarray, others: float):
        self.others = others
        self.shift = np.uint64(63 - max(len(spans), 1).bit_length())  # two to four places for each expression
        places = self._places(spans)
        size = 1 << (64 - int(self.shift))
        self.spans, self.values = np.full(size, -1, np.int64), np.full(size, others, np.float32)
        taken, first = np.unique(places, return_index=True)
        self.spans[taken], self.values[taken] = spans[first], values[first]
        rest = np.ones(len(spans), bool)
        rest[first] = False
        self.crowded = np.zeros(size, bool)
        self.crowded[places[rest]] = True
        self.further = Evidence(spans[rest], values[rest], others) if rest.any() else None

    def _places(self, spans: np.ndarray) -> np.ndarray:
        # The shift differs from table to table, and so do the bits that are mixed in.
        return ((spans.astype(np.uint64) ^ (spans.astype(np.uint64) >> (self.shift >> np.uint64(2)))) * np.uint64(BASE)) >> self.shift

    def of(self, spans: np.ndarray) -> np.ndarray:
        places = self._places(spans)
        found = self.spans[places] == spans
        values = np.where(found, self.values[places], np.float32(self.others))
        if self.further:
            onward = np.flatnonzero(~found & self.crowded[places])
            values[onward] = self.further.of(spans[onward])
        return values


def span_evidence(counts: DataFrame) -> Evidence:
    """Log-likelihood difference of expressions, toxic less ordinary; from the columns span, toxic and n."""
    own = [F.sum(F.when(F.col("toxic") == kind, F.col("n")).otherwise(0)).alias(f"n{kind}") for kind in (0, 1)]
    expressions = saved(counts.groupBy("span").agg(*own).groupBy(F.col("span").bitwiseAND((1 << 8 * ORDER) - 1).alias("expression")).agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.count("*").alias("before")), "expressions")
    totals = expressions.agg(F.sum("before").alias("before"), *[
        total for kind in (0, 1) for total in (F.sum(f"n{kind}").alias(f"n{kind}"), F.count_if(F.col(f"n{kind}") > 0).alias(
            f"kinds{kind}"))]).first()
    labelled = expressions.where("n0 + n1 > 0").toArrow()  # bounded by the sample of labelled documents
    shared = labelled["before"].to_numpy() / (totals["before"] or 1)
    values, others = np.zeros(len(labelled)), 0.0
    for kind, sign in ((0, -1), (1, 1)):
        total = totals[f"n{kind}"]
        left = DISCOUNT * totals[f"kinds{kind}"] / total if total else 1.0  # a class without labelled text has the backoff alone
        values += sign * np.log(np.maximum(labelled[f"n{kind}"].to_numpy() - DISCOUNT, 0) / (total or 1) + left * shared)
        others += sign * np.log(left)
    return Evidence(labelled["expression"].to_numpy(), values, others)


def _measure(model: Evidence, texts: list[bytes]) -> np.ndarray:
    """The FEATURES of each text."""
    data, ends = _folded(texts)
    evidence = np.zeros(len(data) + 1)
    evidence[ORDER - 1:-1] = model.of(_spans(data))
    sums = np.concatenate([[0.0], np.cumsum(evidence)])
    solid = data != 0x20
    starts = np.flatnonzero(solid[1:] & ~solid[:-1]) + 1
    stops = np.flatnonzero(solid[:-1] & ~solid[1:]) + 2  # with the blank after the word
    words = (sums[stops] - sums[starts]) / (stops - starts)
    found = np.zeros((len(texts), len(FEATURES)))
    begins = ends - [len(text) for text in texts]
    own = np.searchsorted(starts, np.concatenate([[0], ends]))
    for row, (low, high) in enumerate(zip(own[:-1], own[1:])):
        if high > low:
            top = np.sort(words[low:high])[-TOP_WORDS:]
            found[row] = ((sums[ends[row] + 1] - sums[begins[row]]) / (ends[row] + 1 - begins[row]), top[-1],
                          top.sum() / TOP_WORDS)
    return found


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a ridge logistic regression, the intercept first, by Newton steps.

    Both classes weigh the same in total, so a score of one half means equal evidence.
    """
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    share = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) if len(y) else np.ones(0)
    penalty = np.diag([1e-3] + [ridge] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (share * (p - y)) + penalty @ w)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per document: its id and score (0 to 1, higher for likelier toxic).

    ``labels`` has the id column and toxic (0 or 1); all its rows may be learned from.
    """
    texts = docs.select(F.col(id_column).alias("id"), whole_text(F.col(text_column)).alias("text"))
    known = (labels.where(F.col("toxic").isin(0, 1)).groupBy(F.col(id_column).alias("of_id")).agg(F.max("toxic").cast("int")
             .alias("toxic")).where("of_id IS NOT NULL"))
    by_hash = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("of_id"), "of_id").limit(sample) for kind in (0, 1)]
    chosen = saved(by_hash[0].union(by_hash[1]), "toxic-sample")
    labelled = texts.join(F.broadcast(chosen), F.col("id") == F.col("of_id"), "left").select(
        F.coalesce("toxic", F.lit(-1)).alias("toxic"), "text")
    model = texts.sparkSession.sparkContext.broadcast(
        span_evidence(labelled.mapInArrow(_count, "span bigint, toxic int, n bigint")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                found = _measure(model.value, [text.encode() for text in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, found.T.copy())], ["id", *FEATURES])

    kind = texts.schema["id"].dataType.simpleString()
    measured = saved(texts.mapInArrow(measure, f"id {kind}, " + ", ".join(f"{name} double" for name in FEATURES)), "toxic-features")
    rows = measured.join(F.broadcast(chosen), F.col("id") == F.col("of_id")).select(*FEATURES, "toxic").toArrow()
    weights = fit_logistic(np.column_stack([rows[name].to_numpy() for name in FEATURES]), rows["toxic"].to_numpy())
    log_odds = sum((F.col(name) * F.lit(float(w)) for name, w in zip(FEATURES, weights[1:])), F.lit(float(weights[0])))
    return measured.select(F.col("id").alias(id_column), (1 / (1 + F.exp(-log_odds))).alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out)
    scored = score_toxicity(read_documents(spark, tables_dir).select("doc_id", "text"), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
