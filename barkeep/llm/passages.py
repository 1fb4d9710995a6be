"""Repeated passages: words covered by a 13-word window that an earlier document has too.

Most windows of a corpus occur once, so grouping all of them would shuffle many times
the text. A count-min sketch settles that first. Each window is represented by its
anchor, the smallest hash among the 5-word spans in it; equal windows have equal
anchors, and neighbouring windows mostly share theirs. Every partition counts its
anchors in two rows of cells; the partition sketches are merged chunk by chunk, and
the cells that reached two are sent to all tasks as two bit arrays. Estimates are
never too low, so no repeated window is lost. A second pass groups only the windows
whose anchor may be repeated, by their exact hash, and finds the first document of
each.

The sketch grows with the corpus up to ``MOST_CELLS`` per row (32 MB of bits). Beyond
that it lets more single windows through, which costs shuffling but changes nothing.

The copies of frequent texts (see ``exact``) are settled where they are read, so large
groups of copies send no windows. A window is removed from every document but those
with its smallest id. Windows are judged on the input, not on what is left. Null texts
have no words; documents without an id are left whole and remove nothing. Input columns
named like a result column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm.corpus import read_documents, saved, whole_text, word_count
from barkeep.llm.exact import heavy_winners, text_digest
from barkeep.llm.word_hashes import Words, mix, text_slices

WIDTH = 13
SPAN = 5
MOST_CELLS = 1 << 28
CHUNK = 1 << 16
ROWS = 2
FLUSH = 1 << 22


def anchored_windows(words: Words, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and anchor of every window of ``width`` words."""
    windows, first = words.windows(width)
    if not len(windows):
        return windows, first, windows
    # Spans are hashed across text borders too; those are never inside a window.
    spans = mix(np.lib.stride_tricks.sliding_window_view(words.hashes, SPAN) @ _WEIGHTS)
    least, reach = spans, 1
    while reach < width - SPAN + 1:
        step = min(reach, width - SPAN + 1 - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return windows, first, least[first]


_WEIGHTS = np.array([pow(0x9E3779B97F4A7C15, power, 1 << 64) for power in range(1, SPAN + 1)], np.uint64)


def _cells(anchors: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each anchor in every row of the sketch, rows after one another."""
    return [(mix(anchors + np.uint64(row)) & np.uint64(cells - 1)).astype(np.int64) + row * cells for row in range(ROWS)]


def repeated_cells(texts: DataFrame, cells: int) -> np.ndarray:
    """Bits of the sketch's cells that were counted at least twice, from the column text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for part in text_slices(batch, 0):
                _, first, anchors = anchored_windows(Words(part.column(0)))
                if len(anchors):
                    # A run of equal anchors counts once in each text; only at text borders do first words skip places.
                    starts = (anchors[1:] != anchors[:-1]) | (first[1:] != first[:-1] + 1)
                    anchors = anchors[np.concatenate([[True], starts])]
                    held += _cells(anchors, cells)
                    size += ROWS * len(anchors)
                if size >= FLUSH:
                    yield sketch(held)
                    held, size = [], 0
        if held:
            yield sketch(held)

    def sketch(held: list[np.ndarray]) -> pa.RecordBatch:
        found = np.sort(np.concatenate(held))
        found = found[np.concatenate([[True, True], found[2:] != found[:-2]])[:len(found)]]  # two of a kind are enough
        chunks, starts = np.unique(found // CHUNK, return_index=True)
        parts = np.split((found % CHUNK).astype(np.uint16), starts[1:])
        return pa.RecordBatch.from_arrays([pa.array(chunks), pa.array([part.tobytes() for part in parts], pa.binary())],
                                          ["chunk", "cells"])

    def merge(table: pa.Table) -> pa.Table:
        counts = np.bincount(np.frombuffer(b"".join(table["cells"].to_pylist()), np.uint16), minlength=CHUNK)
        return pa.table({"chunk": table["chunk"][:1], "bits": pa.array([np.packbits(counts > 1).tobytes()], pa.binary())})

    merged = (texts.mapInArrow(count, "chunk bigint, cells binary").groupBy("chunk")
              .applyInArrow(merge, "chunk bigint, bits binary"))
    bits = np.zeros(ROWS * cells // 8, np.uint8)
    for row in merged.toLocalIterator():
        start = row["chunk"] * CHUNK // 8
        bits[start:start + CHUNK // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _maybe_repeated(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    seen = np.ones(len(anchors), bool)
    for cell in _cells(anchors, len(bits) * 8 // ROWS):
        seen &= (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
    return seen


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, n_words, n_removed and the kept_text (words joined by one space)."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), whole_text(F.col(text_column)).alias("text"))
    digests = saved(texts.select("id", text_digest(F.col("text")).alias("text_sha256"), F.octet_length("text").alias("size")),
                    "digests")
    winners = saved(heavy_winners(digests), "heavy-digests")
    is_copy = (F.coalesce(F.col("heavy_id") < F.col("id"), F.lit(False)) & (F.col("n_words") >= WIDTH))
    marked = (texts.withColumn("text_sha256", text_digest(F.col("text")))
              .join(F.broadcast(winners.select("text_sha256", "heavy_id")), "text_sha256", "left")
              .withColumn("n_words", F.when(F.col("heavy_id").isNotNull(), word_count(F.col("text"))))
              .select("id", "text", "n_words", is_copy.alias("is_copy")))
    single = marked.where(~F.col("is_copy"))

    spans = (digests.agg(F.sum("size")).first()[0] or 0) // 25  # a fifth of the words start a new anchor
    cells = min(MOST_CELLS, max(CHUNK, 1 << (4 * spans).bit_length()))
    sketch = spark.sparkContext.broadcast(repeated_cells(single.select("text"), cells))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                words = Words(part.column(1))
                windows, first, anchors = anchored_windows(words)
                chosen = np.flatnonzero(_maybe_repeated(sketch.value, anchors))
                owner = np.searchsorted(words.ends, first[chosen], "right")
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner)), pa.array(windows[chosen].view(np.int64))], ["id", "window"])

    kind = texts.schema["id"].dataType.simpleString()
    windows = single.where("id IS NOT NULL").select("id", "text").mapInArrow(candidates, f"id {kind}, window bigint")
    # Saved, so that the join is planned by its size and can split a window that very many documents have.
    owners = saved(windows.groupBy("window").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
                   .where("first_id < last_id").select("window", "first_id"), "window-owners")
    removed = (windows.join(owners, "window").where("first_id < id")
               .groupBy("id").agg(F.collect_set("window").alias("windows")).withColumnRenamed("id", "of_id"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                yield _stripped(part)

    rest = (single.join(removed, F.col("id") == F.col("of_id"), "left").select("id", "text", "windows")
            .mapInArrow(strip, f"id {kind}, n_words bigint, n_removed bigint, kept_text string"))
    copies = marked.where("is_copy").select("id", "n_words", F.col("n_words").alias("n_removed"), F.lit("").alias("kept_text"))
    return rest.unionByName(copies).withColumnRenamed("id", id_column)


def _stripped(part: pa.RecordBatch) -> pa.RecordBatch:
    """Rows (id, n_words, n_removed, kept_text) from rows (id, text, removed windows)."""
    words = Words(part.column(1))
    windows, first = words.windows(WIDTH)
    lists = part.column(2)
    sizes = np.diff(lists.offsets.to_numpy())
    gone = np.zeros(len(words.hashes) + 1, np.int64)
    for row in np.flatnonzero(sizes):
        own = slice(*np.searchsorted(first, [words.begins[row], words.ends[row]]))
        hit = first[own][np.isin(windows[own].view(np.int64), lists[row].values.to_numpy())]
        np.add.at(gone, hit, 1)
        np.add.at(gone, hit + WIDTH, -1)
    gone = np.cumsum(gone)[:-1] > 0
    kept = []
    for row, text in enumerate(part.column(1)):
        own = text.as_py().encode().split()
        if sizes[row]:
            own = [own[place] for place in np.flatnonzero(~gone[words.begins[row]:words.ends[row]])]
        kept.append(b" ".join(own).decode())
    total = np.concatenate([[0], np.cumsum(gone)])
    return pa.RecordBatch.from_arrays(
        [part.column(0), pa.array(words.counts), pa.array(total[words.ends] - total[words.begins]), pa.array(kept, pa.string())],
        ["id", "n_words", "n_removed", "kept_text"])


def unrepeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents have."""
    left = remove_repeats(read_documents(spark, tables_dir).select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
