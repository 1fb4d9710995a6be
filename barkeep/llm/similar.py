"""Similar documents: word n-gram Jaccard join by chosen paths.

Documents are sets of five-word shingles (a shorter text is one shingle). To find
pairs of similar sets without comparing all, each set is split recursively on sampled
tokens: at every level a token is chosen when its hash with the path so far falls
below ``reach / size``, so two sets choose the same shared tokens. Sets that end on the
same path of ``DEPTH`` tokens meet in a bucket. One run may miss a pair, so runs are repeated
until the expected recall of pairs at the threshold reaches ``RECALL``. Buckets of one
set are dropped, and of buckets with the same members one is kept.

Texts that share only a passage, such as a license, can meet in one bucket in any number.
A bucket of more than ``large`` sets is therefore split further, by longer paths and again
with repeated runs, unless its sets are alike on average. How alike they are is estimated
from the least hashes of each set, which agree as often as the sets are similar. Each
split leaves a small part of the pairs that share little.

Within the remaining buckets all sets are compared exactly. Buckets beyond ``block`` sets
are dealt into blocks, and every pair of blocks is compared in a task of its own, so memory
stays bounded and no pair is lost. A pair that meets in several buckets is counted in the
first only. Tasks return one row per set, never pairs: how many links it has there and
the smallest set it is connected with. Classes are the connected components of these
links, found by passing on the smallest label until nothing changes.

Equal sets (copies, and texts that differ in white space only) are joined once, as one
set with a number of members, and take part in no pairs. Null counts as the empty text;
texts without words form a class. A document's links are the other documents with a
similarity of at least ``threshold``. Input columns named like a result column are
replaced.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm.corpus import read_documents, saved, whole_text
from barkeep.llm.word_hashes import Words, mix, text_slices

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.998
DEPTH = 2
BLOCK = 512
# Buckets with more sets are split further if their sets have a lower average similarity.
LARGE = 4096
ALIKE = 0.25
SPLIT_DEPTH = 4
SPLIT_RECALL = 0.99
# What is left after so many splits is compared in blocks.
MOST_SPLITS = 6


def runs_needed(recall: float, depth: int) -> int:
    """Runs after which a pair at the threshold has met with a chance of ``recall``.

    Such a pair chooses one shared token on average at every step, so their number is
    nearly Poisson distributed and each step is survived if any of them leads on.
    """
    met = 1.0
    for _ in range(depth):
        met = 1 - math.exp(-met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def shingle_sets(texts: pa.StringArray) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    words = Words(texts)
    shingles, first = words.windows(SHINGLE)
    begins, ends = np.searchsorted(first, words.begins), np.searchsorted(first, words.ends)
    sets = []
    for row, (begin, end) in enumerate(zip(begins, ends)):
        if end > begin:
            sets.append(np.unique(shingles[begin:end]))
        elif words.counts[row]:
            whole = words.hashes[words.begins[row]:words.ends[row]]
            sets.append(mix(np.array([int(sum(int(h) * (2 * i + 3) for i, h in enumerate(whole))) & (1 << 64) - 1], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def run_starts(runs: int) -> np.ndarray:
    """A random number for each run."""
    return mix(np.arange(1, runs + 1, dtype=np.uint64))


def chosen_paths(tokens: np.ndarray, paths: np.ndarray, depth: int, threshold: float = THRESHOLD) -> np.ndarray:
    """``paths`` continued by ``depth`` tokens of a set: numbers that similar sets are likely to share."""
    if not len(tokens):
        return tokens
    limit = np.uint64(min(1 / threshold / len(tokens), 1.0) * (2 ** 64 - 2 ** 12))
    for _ in range(depth):
        hashes = mix(tokens[None, :] ^ paths[:, None])
        path, token = np.nonzero(hashes <= limit)
        paths = mix(hashes[path, token] + paths[path])
    return np.unique(paths)


def _fingerprint(tokens: np.ndarray) -> bytes:
    """128 bits that tell sets apart."""
    return np.array([mix(tokens).sum(), mix(tokens ^ np.uint64(0x5BD1E995)).sum() + np.uint64(len(tokens))], np.uint64).tobytes()


def _describe(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (id, text) to rows (id, set_id, paths)."""
    starts = run_starts(runs_needed(RECALL, DEPTH))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                sets = shingle_sets(part.column(1))
                paths = [chosen_paths(tokens, starts, DEPTH, threshold).view(np.int64) for tokens in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([_fingerprint(tokens) for tokens in sets], pa.binary()),
                     pa.array(paths, pa.list_(pa.int64()))], ["id", "set_id", "paths"])

    return describe


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (set_id, text, buckets) to rows (set_id, tokens, buckets), tokens as bytes.

    Another text under the same document id is left out.
    """
    for batch in batches:
        for part in text_slices(batch, 1):
            sets = shingle_sets(part.column(1))
            own = [_fingerprint(tokens) == name.as_py() for tokens, name in zip(sets, part.column(0))]
            rows = pa.RecordBatch.from_arrays([part.column(0), pa.array([tokens.tobytes() for tokens in sets], pa.binary()),
                                               part.column(2)], ["set_id", "tokens", "buckets"])
            yield rows.filter(pa.array(own))


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every left with every right set."""
    owner = np.repeat(np.arange(len(right)), [len(x) for x in right])
    values = np.concatenate(right) if right else np.empty(0, np.uint64)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    counts = np.zeros((len(left), len(right)), np.int32)
    for row, own in enumerate(left):
        starts, stops = np.searchsorted(values, own), np.searchsorted(values, own, "right")
        sizes = stops - starts
        places = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        counts[row] = np.bincount(owner[places], minlength=len(right))
    return counts


def _compare(threshold: float):
    """Compare the sets of one pair of blocks: links and smallest connected set of each."""

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        bucket, low, high = (part.as_py() for part in key)
        names = table["set_id"].to_pylist()
        table = table.take(list({name: row for row, name in enumerate(names)}.values())).sort_by("set_id")  # repeated rows once
        names, members = table["set_id"].to_pylist(), table["members"].to_numpy()
        blocks = table["of_block"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table["tokens"].to_pylist()]
        earlier = [np.array([b for b in own if b < bucket], np.int64) for own in table["buckets"].to_pylist()]
        left, right = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
        sizes = np.array([len(x) for x in sets])
        common = _shared([sets[i] for i in left], [sets[i] for i in right])
        union = sizes[left][:, None] + sizes[right][None, :] - common
        linked = common >= threshold * union
        linked &= _shared([earlier[i] for i in left], [earlier[i] for i in right]) == 0
        if low == high:
            np.fill_diagonal(linked, False)
        links = np.zeros(len(names), np.int64)
        links[left] += linked @ members[right]
        if low != high:
            links[right] += linked.T @ members[left]
        root = np.arange(len(names))
        while True:  # the smallest label among neighbours, until it is the same all over a component
            new = root.copy()
            rows, columns = np.nonzero(linked)
            a, b = left[rows], right[columns]
            np.minimum.at(new, a, root[b])
            np.minimum.at(new, b, root[a])
            new = new[new]
            if (new == root).all():
                break
            root = new
        found = np.flatnonzero(links)
        return pa.table({"set_id": pa.array([names[i] for i in found], pa.binary()), "links": links[found],
                         "to_id": pa.array([names[i] for i in root[found]], pa.binary())})

    return compare


def _meetings(paths: DataFrame) -> DataFrame:
    """Rows (set_id, path, size) of the buckets with several sets, from the rows (set_id, path)."""
    buckets = (paths.groupBy("path").agg(F.count("*").alias("size"), F.expr("sum(xxhash64(set_id) % 1000000007)").alias("a"),
                                         F.expr("bit_xor(xxhash64(set_id, 1))").alias("b"))
               .where("size > 1").groupBy("size", "a", "b").agg(F.min("path").alias("path")).select("path", "size"))
    return saved(paths.join(buckets, "path").select("set_id", "path", "size"), "buckets")


def _least_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (set_id, tokens, buckets) to rows (bucket, place, least), the least hash of the set for several functions."""
    starts = run_starts(16) ^ np.uint64(0xA5A5A5A5A5A5A5A5)
    for batch in batches:
        rows = [np.empty((3, 0), np.int64)]
        for tokens, buckets in zip(batch.column(1), batch.column(2)):
            own = np.frombuffer(tokens.as_py(), np.uint64)
            if len(own):
                least = np.array([mix(own ^ start).min() for start in starts]).view(np.int64)
                paths = buckets.values.to_numpy()
                rows.append(np.stack([np.repeat(paths, len(starts)), np.tile(np.arange(len(starts)), len(paths)),
                                      np.tile(least, len(paths))]))
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in np.concatenate(rows, axis=1)],
                                         ["bucket", "place", "least"])


def _longer_paths(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (set_id, tokens, buckets) to rows (set_id, path), the paths going on from each bucket in several runs."""
    starts = run_starts(runs_needed(SPLIT_RECALL, SPLIT_DEPTH))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, found = [], [np.empty(0, np.int64)]
            for name, tokens, buckets in zip(*batch.columns):
                own = np.frombuffer(tokens.as_py(), np.uint64)
                for bucket in buckets.values.to_numpy().view(np.uint64):
                    found.append(chosen_paths(own, mix(starts + bucket), SPLIT_DEPTH, threshold).view(np.int64))
                    names += [name.as_py()] * len(found[-1])
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(np.concatenate(found))], ["set_id", "path"])

    return extend


def _set_tokens(met: DataFrame, sets: DataFrame, texts: DataFrame, large: int) -> DataFrame:
    """Rows (set_id, tokens, buckets) of the sets in the rows (set_id, path, size), with their large buckets only."""
    owned = (met.groupBy("set_id").agg(F.collect_list(F.when(F.col("size") > large, F.col("path"))).alias("buckets"))
             .join(sets.select("set_id", F.col("id").alias("of_id")), "set_id"))
    return (texts.join(owned, F.col("id").eqNullSafe(F.col("of_id"))).select("set_id", "text", "buckets")
            .mapInArrow(_tokens, "set_id binary, tokens binary, buckets array<bigint>"))


def split_large_buckets(met: DataFrame, tokens: DataFrame, threshold: float, large: int) -> DataFrame:
    """Replace large buckets of mostly different sets by smaller ones, in rows (set_id, path, size).

    ``tokens`` has the rows (set_id, tokens, buckets) of all sets with their large buckets.
    """
    done, left = met.where(F.col("size") <= large), met.where(F.col("size") > large)
    held = tokens.where(F.size("buckets") > 0)
    for split in range(MOST_SPLITS):
        if left.isEmpty():
            return done
        if split:
            owned = left.groupBy("set_id").agg(F.collect_list("path").alias("buckets"))
            held = saved(held.select("set_id", "tokens").join(owned, "set_id"), "large-bucket-tokens")
        same = (held.mapInArrow(_least_hashes, "bucket bigint, place bigint, least bigint")
                .groupBy("bucket", "place", "least").agg(F.count("*").cast("double").alias("n"))
                .groupBy("bucket", "place").agg((F.sum(F.col("n") * (F.col("n") - 1)) / F.pow(F.sum("n"), 2)).alias("same"))
                .groupBy("bucket").agg(F.avg("same").alias("same")))
        mixed = saved(same.where(F.col("same") < ALIKE).select(F.col("bucket").alias("path")), "mixed-buckets")
        done = done.unionByName(left.join(F.broadcast(mixed), "path", "left_anti"))
        # Large buckets are few, so they come to the sets and no tokens are moved.
        chosen = (held.select("set_id", "tokens", F.explode("buckets").alias("path")).join(F.broadcast(mixed), "path")
                  .select("set_id", "tokens", F.array("path").alias("buckets")))
        smaller = _meetings(chosen.mapInArrow(_longer_paths(threshold), "set_id binary, path bigint"))
        done, left = done.unionByName(smaller.where(F.col("size") <= large)), smaller.where(F.col("size") > large)
    return done.unionByName(left)


def link_sets(sets: DataFrame, texts: DataFrame, threshold: float = THRESHOLD, block: int = BLOCK,
              large: int = LARGE) -> DataFrame:
    """Rows (set_id, links, to_id) from the columns set_id, id, members and paths, and the texts by id.

    The texts are moved once, for the tokens of every set that meets another.
    """
    met = _meetings(sets.select("set_id", F.explode("paths").alias("path")))
    tokens = saved(_set_tokens(met, sets, texts, large), "bucket-tokens")
    owned = (split_large_buckets(met, tokens, threshold, large).groupBy("set_id")
             .agg(F.collect_list(F.struct("path", "size")).alias("met")).join(sets.select("set_id", "members"), "set_id"))
    blocks = F.ceil(F.col("size") / block).cast("int")
    dealt = (tokens.select("set_id", "tokens").join(owned, "set_id")
             .select("set_id", "tokens", "members", F.col("met.path").alias("buckets"), F.inline("met"))
             .withColumn("of_block", F.pmod(F.xxhash64("set_id", F.lit(7)), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("set_id", "tokens", "members", "buckets", "path", "of_block", F.least("of_block", "other").alias("low"),
                     F.greatest("of_block", "other").alias("high")))
    return (dealt.groupBy("path", "low", "high")
            .applyInArrow(_compare(threshold), "set_id binary, links bigint, to_id binary"))


def components(edges: DataFrame) -> DataFrame:
    """Smallest node of each connected component as (node, class), from the edges (a, b).

    Every round gives each node the smallest label among its neighbours and then that
    label's own label, so chains shrink by half; the rounds are logarithmic in practice.
    """
    both = saved(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("class")), "labels")
    while True:
        heard = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("class").alias("heard")))
        near = labels.join(heard, F.col("node") == F.col("a")).select(
            "node", "class", F.least("class", "heard").alias("near"))
        onward = labels.select(F.col("node").alias("near"), F.col("class").alias("far"))
        moved = saved(near.join(onward, "near", "left").select(
            "node", F.least("near", "far").alias("class"), (F.least("near", "far") < F.col("class")).alias("changed")), "labels")
        labels = moved.select("node", "class")
        if not moved.where("changed").limit(1).count():
            return labels


def similarity_classes(docs: DataFrame, threshold: float = THRESHOLD, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """One row per document: its id, class_id (smallest id of its class) and n_links."""
    texts = docs.select(F.col(id_column).alias("id"), whole_text(F.col(text_column)).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    described = saved(texts.mapInArrow(_describe(threshold), f"id {kind}, set_id binary, paths array<bigint>"), "shingle-paths")
    sets = saved(described.groupBy("set_id").agg(F.min("id").alias("id"), F.count("*").alias("members"),
                                                 F.first("paths").alias("paths")), "shingle-sets")
    links = saved(link_sets(sets, texts, threshold), "set-links")
    labels = components(links.select(F.col("set_id").alias("a"), F.col("to_id").alias("b")))
    counted = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    named = sets.select("set_id", "id", "members").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "id", "members", F.coalesce("class", "set_id").alias("class"))
    firsts = named.groupBy("class").agg(F.min("id").alias("class_id"))
    judged = (named.join(firsts, "class").join(counted, "set_id", "left")
              .select("set_id", "class_id", (F.col("members") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return described.select("id", "set_id").join(judged, "set_id").select(F.col("id").alias(id_column), "class_id", "n_links")


def drop_similar(docs: DataFrame, threshold: float = THRESHOLD, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The documents with the smallest id of each class, columns unchanged.

    Rows are told apart by id and text, so of different texts under one id each is judged by itself.
    Rows without an id come last; repeated rows stay or go together.
    """
    row = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    classes = similarity_classes(docs.select(row.alias("row"), F.col(text_column).alias("text")), threshold, "row", "text")
    mark = max(docs.columns, key=len) + "_dropped"  # longer than any name in use
    dropped = classes.where(F.col("class_id") < F.col("row")).select(F.col("row").alias(mark)).distinct()
    return docs.join(dropped, row.eqNullSafe(F.col(mark)), "left_anti")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of similar texts of every document, and how many documents it is linked with."""
    return similarity_classes(read_documents(spark, tables_dir).select("doc_id", "text"))
