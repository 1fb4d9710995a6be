"""Hard negatives: for an anchor and one of its positives, rows of another label that score nearly as high.

Scores are inner products of integer vectors (components times ``SCALE``, rounded down), so
they are exact and results don't depend on how rows are dealt to tasks. Rows meet the anchors
in tiles of at most about ``ANCHORS`` by ``ROWS`` vectors. A tile's scores are one matrix
product, worked out by Strassen's recursion: each level halves both matrices, padded with
zeros, and needs seven products instead of eight. Additions wrap around like the product
itself, so intermediate sums can't spoil a result that fits.

Every tile passes on the best rows of each anchor only, and such short lists merge into the
best of all tiles. That happens twice: first for the positives, among rows of the anchor's own
label, then for the negatives, whose score must lie in a window below the positive's score.

Rows without an id, label or vector, or with a component that is null or not finite, take no
part. Of rows that repeat an id, the one with the smallest label and vector counts. Shorter
vectors are filled up with zeros. Components beyond 2^23 steps are clipped, so that scores fit
into 64 bits. Anchors without a positive or without a negative in the window are absent.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkeep.llm.corpus import saved

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
WINDOW = (30, 90)  # percent of the positive's score
ANCHORS = 512
ROWS = 4096
LEAF = 32
LARGEST = float(1 << 23)
NOTHING = np.iinfo(np.int64).min


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner product of every row of ``a`` with every row of ``b``, all int64."""
    levels = max(0, (min(a.shape[0], a.shape[1], b.shape[0]) // LEAF).bit_length() - 1)
    step = 1 << levels
    padded = [np.pad(m, [(0, -side % step) for side in m.shape]) for m in (a, b)]
    return _strassen(*padded, levels)[:a.shape[0], :b.shape[0]]


def _strassen(a: np.ndarray, b: np.ndarray, levels: int) -> np.ndarray:
    """``a`` times the transpose of ``b``, whose sides can be halved ``levels`` times."""
    if levels == 0:
        return a @ b.T
    (a11, a12), (a21, a22) = _quarters(a)
    (b11, b21), (b12, b22) = _quarters(b)  # of the transpose
    levels -= 1
    diagonal = _strassen(a11 + a22, b11 + b22, levels)
    lower = _strassen(a21 + a22, b11, levels)
    right = _strassen(a11, b12 - b22, levels)
    left = _strassen(a22, b21 - b11, levels)
    upper = _strassen(a11 + a12, b22, levels)
    return np.block([[diagonal + left - upper + _strassen(a12 - a22, b21 + b22, levels), right + upper],
                     [lower + left, diagonal - lower + right + _strassen(a21 - a11, b11 + b12, levels)]])


def _quarters(m: np.ndarray) -> list[list[np.ndarray]]:
    return [np.hsplit(half, 2) for half in np.vsplit(m, 2)]


def best_places(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``n`` highest allowed scores of every row; the first columns win ties."""
    scores = np.where(allowed, scores, NOTHING)
    least = np.partition(scores, -n, axis=1)[:, -n] if n < scores.shape[1] else np.full(len(scores), NOTHING)
    rows, columns = np.nonzero((scores >= least[:, None]) & allowed)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    first = np.arange(len(rows)) - np.searchsorted(rows, rows) < n
    return rows[first], columns[first]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = vectors.combine_chunks()
    found = np.zeros((len(lists), width), np.int64)
    found[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
    return found


def _tiles(anchors: DataFrame, rows: DataFrame, group: str, pick: Callable[..., pa.Table], schema: str) -> DataFrame:
    """``pick(anchors, rows, scores)`` for tiles that bring every anchor together with all rows of its ``group``.

    Each group is cut into blocks of bounded size by a hash of the id.
    """
    sizes = (rows.groupBy(group).agg(F.ceil(F.count("*") / ROWS).cast("int").alias("blocks"))
             .join(anchors.groupBy(group).agg(F.ceil(F.count("*") / ANCHORS).cast("int").alias("anchor_blocks")), group))
    sizes = saved(sizes, "tile-sizes")

    def block(of: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(of)).cast("int")

    def every(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    # Renamed to themselves, so that Spark can tell both sides of the same table apart.
    own = [F.col(name).alias(name) for name in anchors.columns]
    left = anchors.join(sizes, group).select(*own, block("anchor_blocks").alias("anchor_block"), every("blocks").alias("block"))
    right = rows.join(sizes, group).select(*rows.columns, block("blocks").alias("block"), every("anchor_blocks").alias("anchor_block"))

    def tile(some: pa.Table, others: pa.Table) -> pa.Table:
        if not len(some) or not len(others):
            return pa.table({name: pa.array([], pa.int64()) for name in names})
        others = others.sort_by("vec_id")
        width = max(pc.max(pc.list_value_length(table["vector"])).as_py() for table in (some, others))
        scores = inner_products(_matrix(some["vector"], width), _matrix(others["vector"], width))
        return pick(some, others, scores)

    names = [column.split()[0] for column in schema.split(", ")]
    key = [group, "anchor_block", "block"]
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(tile, schema)


def _first(found: DataFrame, keys: list[str], other: str, n: int) -> DataFrame:
    """The best ``n`` rows of each key by ``<other>_score``, then ``<other>_id``; every task drops what can't be among them."""
    best = Window.partitionBy(*keys).orderBy(F.col(f"{other}_score").desc(), f"{other}_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)


def integer_vectors(vectors: DataFrame, scale: int, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """Rows that take part, as (vec_id, label, vector of integers)."""
    whole = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform(vector_column, lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))).cast("long"))
    return (vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & whole)
            .select(F.col(id_column).cast("long").alias("vec_id"), F.struct(F.col(label_column).alias("label"), steps.alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        window: tuple[int, int] = WINDOW, scale: int = SCALE, id_column: str = "vec_id",
                        vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score), rank from 1.

    ``is_anchor`` is a condition on the column ``vec_id``. An anchor's positives are its best
    ``positives`` other rows of the same label; each gets the best ``negatives`` rows of other
    labels whose score is within ``window`` percent of its own.
    """
    rows = saved(integer_vectors(vectors, scale, id_column, vector_column, label_column), "integer-vectors")
    anchors = rows.where(is_anchor)
    low, high = window

    def pick_positives(some: pa.Table, others: pa.Table, scores: np.ndarray) -> pa.Table:
        own, other = some["vec_id"].to_numpy(), others["vec_id"].to_numpy()
        at, of = best_places(scores, own[:, None] != other, positives)
        return pa.table({"anchor_id": own[at], "positive_id": other[of], "positive_score": scores[at, of]})

    found = _tiles(anchors, rows, "label", pick_positives, "anchor_id bigint, positive_id bigint, positive_score bigint")
    chosen = saved(_first(found, ["anchor_id"], "positive", positives), "positives")

    def pick_negatives(some: pa.Table, others: pa.Table, scores: np.ndarray) -> pa.Table:
        # Labels can have any type; equal ones get equal numbers.
        labels = pa.chunked_array(some["label"].chunks + others["label"].chunks).combine_chunks().dictionary_encode().indices.to_numpy()
        differs = labels[:len(some), None] != labels[len(some):]
        lists = some["positives"].combine_chunks()
        sizes, starts = lists.value_lengths().to_numpy(), lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
        ids, limits = (lists.flatten().field(name).to_numpy() for name in ("positive_id", "positive_score"))
        parts = []
        for place in range(sizes.max()):
            having = np.flatnonzero(sizes > place)
            pair = starts[having] + place
            limit, own = limits[pair][:, None], scores[having]
            at, of = best_places(own, differs[having] & (low * limit <= 100 * own) & (100 * own <= high * limit), negatives)
            parts.append((some["vec_id"].to_numpy()[having[at]], ids[pair[at]], limits[pair[at]], others["vec_id"].to_numpy()[of], own[at, of]))
        return pa.table([np.concatenate(column) for column in zip(*parts)],
                        ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    pairs = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    everything = F.lit(0).alias("all")
    found = _tiles(anchors.join(pairs, "vec_id").select("*", everything), rows.select("*", everything), "all", pick_negatives,
                   "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    return _first(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
