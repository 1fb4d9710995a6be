"""Repeated stretches of bytes: remove every byte covered by a long string that also starts elsewhere.

A suffix array of a whole corpus fits no machine, so strings that could be equal are brought
together first. Every string of ``WIDTH`` bytes is represented by its anchor: of the shorter
strings in it, the one with the smallest hash. Equal strings have equal anchors at the same
place, and neighbours mostly share theirs, so a text falls into pieces of a few hundred bytes,
one per anchor. Pieces whose anchor occurs once in the corpus are dropped by a bit array of
repeated anchors; equal pieces become one with a count.

The rest is dealt into bounded buckets by anchor. Each bucket builds one suffix array (see
``suffixes``) over its pieces, cut into short chunks by the same kind of anchor. Neighbours in
it that share enough chunks nominate the strings around them, and an exact comparison of
hashes confirms them. An anchor with too many different pieces for one bucket, such as that of
a very common passage in changing surroundings, is cut again around longer anchors, down to
single strings; nothing is left out.

The bit array grows with the corpus up to ``MOST_BITS``. Beyond that, more single pieces pass
it, which costs shuffling but changes nothing.

Strings never cross documents, and are judged on the input, not on what is left. Null texts count
as empty. Very long texts are read in overlapping parts. Repeated rows and rows without an id
are texts like others. Input columns named like a result column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm.corpus import let_workers_import, read_documents, saved, whole_text
from barkeep.llm.suffixes import suffix_array
from barkeep.llm.word_hashes import SLICE_BYTES, mix, powers_of_base, text_slices

WIDTH = 400
# How many places a string's anchor is chosen from; each cut of an overfull bucket uses longer anchors.
CHOICES = (369, 93, 24, 6, 1)
MOST_PIECES = 2048
MOST_BITS = 1 << 28
BITS_EACH = 16
CHUNK_CHOICES = 64
CHUNK_ANCHOR = 16
# Two equal strings share at least this many chunks.
COMMON_CHUNKS = 4
PLACE = np.uint64(0xFFFFFFFF)


class Bytes:
    """Some texts after one another, with hashes of any stretch; text i is ``data[begins[i]:ends[i]]``."""

    def __init__(self, texts: list[bytes] | list[memoryview]):
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        self.begins = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        size = len(self.data)
        powers, self.inverses = powers_of_base(max(2 * SLICE_BYTES, 1 << size.bit_length()))
        self.sums = np.zeros(size + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[:size], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * self.inverses[starts])

    def all_hashes(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from each place on."""
        return mix((self.sums[width:] - self.sums[:-width]) * self.inverses[:max(0, len(self.sums) - width)])

    def windows(self, width: int) -> np.ndarray:
        """Places from which ``width`` bytes lie within one text."""
        return np.concatenate([np.arange(b, e) for b, e in zip(self.begins, self.ends - width + 1) if e > b] or [np.empty(0, np.int64)])

    def anchors(self, choices: int, length: int) -> np.ndarray:
        """For every place, the first place with the smallest hash of ``length`` bytes among the next ``choices``."""
        hashes = self.all_hashes(length)
        least, reach = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64), 1
        while reach < choices:
            step = min(reach, choices - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        return (least & PLACE).astype(np.int64)


def _pieces(texts: Bytes, choices: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and key (hash of the anchor) of every piece."""
    first = texts.windows(WIDTH)
    if not len(first):
        return first, first, first.astype(np.uint64)
    length = WIDTH + 1 - choices
    anchors = texts.anchors(choices, length)[first]
    new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (first[1:] != first[:-1] + 1)]))
    last = np.append(new[1:], len(first)) - 1
    return first[new], first[last] + WIDTH, texts.hashes(anchors[new], anchors[new] + length)


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, Bytes]]:
    """Rows, offsets and bytes of the column text, in parts of bounded size; a long text comes in overlapping ones."""
    rows = 0
    for part in text_slices(batch, batch.schema.get_field_index("text")):
        texts = [text.as_buffer() for text in part.column("text").cast(pa.binary())]
        own = np.arange(rows, rows + len(texts))
        rows += len(texts)
        if len(texts) > 1 or len(texts[0]) <= 2 * SLICE_BYTES:
            yield own, np.zeros(len(own), np.int64), Bytes(texts)
        else:
            for offset in range(0, len(texts[0]) - WIDTH + 1, SLICE_BYTES):
                yield own, np.array([offset]), Bytes([memoryview(texts[0])[offset:offset + SLICE_BYTES + WIDTH - 1]])


def _repeated_anchors(texts: DataFrame, choices: int) -> np.ndarray:
    """Bits of the anchors that occur at least twice, from the columns copies and text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies = batch.column("copies").to_numpy()
            for rows, _, part in _parts(batch):
                start, _, key = _pieces(part, choices)
                keys, place = np.unique(key, return_inverse=True)
                times = np.bincount(place, copies[rows[np.searchsorted(part.ends, start, "right")]], len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], ["key", "times"])

    keys = saved(texts.mapInArrow(count, "key bigint, times bigint").groupBy("key").agg(F.sum("times").alias("times"))
                 .where("times > 1").select("key"), "repeated-anchors")
    size = min(MOST_BITS, max(1 << 15, 1 << (BITS_EACH * keys.count()).bit_length()))
    bit = F.pmod("key", F.lit(size)) + 1
    found = keys.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros(size // 8, np.uint8)
    for row in found.toLocalIterator():
        bits[(row["bucket"] - 1) * 4096:row["bucket"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _repeated_pieces(texts: DataFrame, choices: int) -> DataFrame:
    """Pieces whose anchor may be repeated, as (id, start, key, piece, copies, text).

    Of equal pieces that are read together only one has its text.
    """
    repeated = texts.sparkSession.sparkContext.broadcast(_repeated_anchors(texts, choices))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, offsets, part in _parts(batch):
                start, stop, key = _pieces(part, choices)
                bit = (key & np.uint64(8 * len(repeated.value) - 1)).astype(np.int64)
                chosen = (repeated.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
                start, stop, key = start[chosen], stop[chosen], key[chosen]
                piece = part.hashes(start, stop) + (stop - start).astype(np.uint64)
                first = np.zeros(len(piece), bool)
                first[np.unique(piece, return_index=True)[1]] = True
                own = np.searchsorted(part.ends, start, "right")
                data = part.data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows[own])), pa.array(start - part.begins[own] + offsets[own]),
                     pa.array(key.view(np.int64)), pa.array(piece.view(np.int64)), batch.column("copies").take(pa.array(rows[own])),
                     pa.array([data[a:b] if new else None for a, b, new in zip(start, stop, first)], pa.binary())],
                    ["id", "start", "key", "piece", "copies", "text"])

    return texts.mapInArrow(cut, "id string, start bigint, key bigint, piece bigint, copies bigint, text binary")


def _nominated(texts: Bytes, copies: np.ndarray) -> np.ndarray:
    """Places from which ``WIDTH`` bytes may be repeated, by the neighbours in a suffix array of chunks.

    ``copies`` tells how many texts each one stands for.
    """
    first = texts.windows(WIDTH)
    anchors = texts.anchors(CHUNK_CHOICES, CHUNK_ANCHOR)
    cuts = np.unique(anchors[texts.windows(CHUNK_CHOICES + CHUNK_ANCHOR - 1)])
    own = np.searchsorted(texts.ends, cuts, "right")
    symbols = np.unique(texts.hashes(cuts[:-1], cuts[1:]), return_inverse=True)[1]
    # What follows the last cut of a text is compared with nothing.
    symbols = np.where(own[1:] == own[:-1], symbols, -1 - np.arange(len(symbols)))
    symbols = np.concatenate([symbols, -len(cuts) - np.arange(COMMON_CHUNKS)])
    order = suffix_array(symbols[:len(cuts)])
    alike = np.ones(len(order) - 1, bool)
    for place in range(COMMON_CHUNKS):
        alike &= symbols[order[1:] + place] == symbols[order[:-1] + place]
    shared = copies[own] > 1
    shared[order[1:][alike]] = True
    shared[order[:-1][alike]] = True
    return first[shared[np.searchsorted(cuts, anchors[first])]]


def _find_repeats(bucket: pa.Table) -> pa.Table:
    """Stretches (key, piece, low, high) of the bucket's pieces that are covered by repeated strings."""
    key, piece, copies = (bucket[name].to_numpy() for name in ("key", "piece", "copies"))
    place = np.unique(key, return_inverse=True)[1]
    rows = np.flatnonzero(np.bincount(place, copies)[place] > 1)
    found = np.empty(0, np.int64)
    if len(rows):
        texts = Bytes(bucket["text"].take(pa.array(rows)).to_pylist())
        found = _nominated(texts, copies[rows])
    if not len(found):
        return pa.table({name: pa.array([], pa.int64()) for name in ("key", "piece", "low", "high")})
    own = np.searchsorted(texts.ends, found, "right")
    same = np.unique(texts.hashes(found, found + WIDTH), return_inverse=True)[1]
    repeated = np.bincount(same, copies[rows[own]])[same] > 1
    found, own = found[repeated], own[repeated]
    new = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1] + 1) | (own[1:] != own[:-1])])[:len(found)])
    last = np.append(new[1:], len(found))[:len(new)] - 1
    own = own[new]
    return pa.table({"key": key[rows[own]], "piece": piece[rows[own]], "low": found[new] - texts.begins[own],
                     "high": found[last] + WIDTH - texts.begins[own]})


def repeated_stretches(texts: DataFrame, cut: int = 0) -> DataFrame:
    """Rows (id, low, high): bytes low to high (exclusive) of a text are covered by repeated strings.

    ``texts`` has the columns id (string, equal for equal texts), copies and text.
    """
    pieces = saved(_repeated_pieces(texts, CHOICES[cut]), "pieces")
    distinct = saved(pieces.groupBy("key", "piece").agg(F.sum("copies").alias("copies"), F.first("text", True).alias("text")), "distinct-pieces")
    crowded = saved(distinct.groupBy("key").agg(F.count("*").alias("pieces")).where(F.col("pieces") > MOST_PIECES).select("key"), "crowded-anchors")
    within = distinct
    if cut + 1 < len(CHOICES) and not crowded.isEmpty():
        within = distinct.join(crowded, "key", "left_anti")
    buckets = 1 + (within.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SLICE_BYTES
    found = (within.groupBy(F.pmod("key", F.lit(buckets)).alias("bucket"))
             .applyInArrow(_find_repeats, "key bigint, piece bigint, low bigint, high bigint"))
    if within is not distinct:
        rest = distinct.join(crowded, "key", "left_semi").select(F.concat_ws("/", "key", "piece").alias("id"), "copies", "text")
        names = F.split("id", "/")
        found = found.unionByName(repeated_stretches(rest, cut + 1).select(
            names[0].cast("long").alias("key"), names[1].cast("long").alias("piece"), "low", "high"))
    # Saved, so that the join is planned by its size and can split a piece that very many texts have.
    found = saved(found, "repeated-stretches")
    return (pieces.select("id", "start", "key", "piece").distinct().join(found, ["key", "piece"])
            .select("id", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")))


def _stripped(part: pa.RecordBatch) -> pa.RecordBatch:
    """Rows (id, n_bytes, n_removed, n_spans, kept) from rows (id, text, stretches)."""
    removed, spans, kept = [], [], []
    for text, stretches in zip(part.column(1).cast(pa.binary()).to_pylist(), part.column(2).to_pylist()):
        merged: list[list[int]] = []
        for stretch in sorted((s["low"], s["high"]) for s in stretches or []):
            if merged and stretch[0] <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], stretch[1])
            else:
                merged.append(list(stretch))
        edges = [0, *(edge for stretch in merged for edge in stretch), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        removed.append(len(text) - len(kept[-1]))
        spans.append(len(merged))
    sizes = np.array([len(text) for text in kept], np.int64) + removed
    return pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                                       pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, n_bytes, n_removed, n_spans (removed stretches) and the bytes kept.

    The kept bytes are binary, for a string can end in the middle of a character.
    """
    let_workers_import(docs.sparkSession)
    text = whole_text(F.col(text_column))
    texts = docs.select(F.sha2(text, 256).alias("id"), F.lit(1).cast("long").alias("copies"), text.alias("text"))
    stretches = (repeated_stretches(texts).groupBy(F.col("id").alias("digest"))
                 .agg(F.collect_set(F.struct("low", "high")).alias("stretches")))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                yield _stripped(part)

    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.join(stretches, F.sha2("text", 256) == F.col("digest"), "left").select("id", "text", "stretches")
            .mapInArrow(strip, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
            .withColumnRenamed("id", id_column))


def unrepeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its repeated stretches of bytes, as a digest."""
    left = remove_repeated_bytes(read_documents(spark, tables_dir).select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
