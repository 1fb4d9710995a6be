"""Periodic runs: stretches of a text in which the same few words repeat over and over.

The search uses a dictionary of basic factors: every stretch of 1, 2, 4, 8, ... words gets a
number that is equal for equal stretches of a text; two numbers of one length give that of the
next. Where a stretch occurs again within twice its length, and then again after the same
distance, the occurrences form an arithmetic progression and propose that distance as a
period. Each proposal is extended in both directions by comparing numbers, the longest
stretches first; proposals that end up with the same borders are one run, with their smallest
period.

Stretches that don't recur in their text drop out at once, so ordinary text costs a few passes
over its words, and a text of any length takes memory in proportion to its words times the
logarithm of its longest repeated stretch. Texts are independent of each other: nothing is
shuffled. Words are compared by 64-bit hashes. Null texts count as empty; empty texts have no runs.
Repeated rows and rows without an id are handled like others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.llm.corpus import let_workers_import, whole_text
from barkeep.llm.word_hashes import BASE, Words, mix, text_slices

LEAST_WORDS = 6
LEAST_REPEATS = 4
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class BasicFactors:
    """Numbers of the stretches of 1, 2, 4, ... words that recur, and the periods they propose.

    ``words`` holds a number per word, equal only for equal words of one text. Stretches
    that occur once have numbers of their own, below zero.
    """

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.levels: list[np.ndarray] = []
        self.starts, self.periods = np.empty(0, np.int64), np.empty(0, np.int64)
        places, keys, length = np.arange(self.size), words, 1
        while len(places):
            order = np.argsort(keys, kind="stable")
            again = keys[order[1:]] == keys[order[:-1]]
            recurs = np.concatenate([again, [False]]) | np.concatenate([[False], again])
            numbers = -1 - np.arange(self.size)
            numbers[places[order[recurs]]] = np.concatenate([[0], np.cumsum(~again)])[recurs]
            self.levels.append(numbers)
            self._propose(places[order[:-1][again]], places[order[1:][again]], length)
            places = np.flatnonzero(numbers[:max(0, self.size - length)] >= 0)
            places = places[numbers[places + length] >= 0]
            keys = numbers[places] * self.size + numbers[places + length]
            length *= 2

    def _propose(self, here: np.ndarray, following: np.ndarray, length: int) -> None:
        """Periods from the next occurrence of each stretch of ``length`` words."""
        distance = np.zeros(self.size + 1, np.int64)
        distance[here] = following - here
        near = here[distance[here] <= 2 * length]
        regular = np.zeros(self.size + 1, np.int64)
        steady = near[distance[near + distance[near]] == distance[near]]
        regular[steady] = distance[steady]
        steady = np.flatnonzero((regular > 0) & (regular != np.roll(regular, 1)))  # the first place of each progression
        self.starts = np.concatenate([self.starts, steady])
        self.periods = np.concatenate([self.periods, regular[steady]])

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and smallest period of every proposed run, by start, then period."""
        low, high, period = self.starts.copy(), self.starts.copy(), self.periods
        for level in range(len(self.levels) - 1, -1, -1):
            numbers, length = self.levels[level], 1 << level
            fits = np.flatnonzero(high + period < self.size)
            same = fits[numbers[high[fits]] == numbers[high[fits] + period[fits]]]
            high[same] += length
            fits = np.flatnonzero(low >= length)
            same = fits[numbers[low[fits] - length] == numbers[low[fits] - length + period[fits]]]
            low[same] -= length
        high += period
        order = np.lexsort((period, high, low))
        low, high, period = low[order], high[order], period[order]
        new = np.concatenate([[True], (low[1:] != low[:-1]) | (high[1:] != high[:-1])])[:len(low)]
        low, high, period = low[new], high[new], period[new]
        long = (high - low >= LEAST_WORDS) & (high - low >= LEAST_REPEATS * period)
        order = np.lexsort((period[long], low[long]))
        return low[long][order], high[long][order], period[long][order]


def _collapsed(part: pa.RecordBatch) -> pa.RecordBatch:
    """Rows (id, n_words, runs, kept_text) from rows (id, text)."""
    words = Words(part.column(1))
    owner = np.repeat(np.arange(len(part), dtype=np.uint64), words.counts)
    low, high, period = BasicFactors(mix(words.hashes + owner * np.uint64(BASE))).runs()
    edges = np.searchsorted(low, np.concatenate([words.begins, words.ends[-1:]]))
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, low + period, 1)
    np.add.at(change, high, -1)
    gone = np.cumsum(change)[:-1] > 0
    kept = []
    for row, text in enumerate(part.column(1)):
        own = text.as_py().encode().split()
        if edges[row] < edges[row + 1]:
            own = [own[place] for place in np.flatnonzero(~gone[words.begins[row]:words.ends[row]])]
        kept.append(b" ".join(own).decode())
    first = low - np.repeat(words.begins, np.diff(edges))
    runs = pa.StructArray.from_arrays([pa.array(first), pa.array(high - low), pa.array(period)], fields=list(RUN))
    return pa.RecordBatch.from_arrays(
        [part.column(0), pa.array(words.counts), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), runs), pa.array(kept, pa.string())],
        ["id", "n_words", "runs", "kept_text"])


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, n_words, runs and kept_text.

    A run is a stretch of at least ``LEAST_WORDS`` words and ``LEAST_REPEATS`` periods that no
    neighbouring word continues: (start, length, period), all in words, by start, then period.
    ``kept_text`` has the words that no run covers after its first period, joined by one space.
    """
    let_workers_import(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), whole_text(F.col(text_column)).alias("text"))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                yield _collapsed(part)

    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(collapse, f"id {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, kept_text string")
    return found.withColumnRenamed("id", id_column)
