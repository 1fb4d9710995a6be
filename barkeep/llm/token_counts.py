"""Token counts by byte-pair merging, without producing token ids.

The vocabulary file names the merges in order of rank. A word starts as one symbol
per byte, the last with the end-of-word mark; the adjacent pair of lowest rank is
merged until none is left. Pairs wait in a heap, symbols in a linked list, so a word
of n bytes takes O(n log n). The count is the number of symbols minus the number of
merges. Counts of words are remembered per task, in a cache of bounded size, since
most words of a text have been seen before.

The text is prepared as the vocabulary file says: composed (NFC), lower case, split
into contractions, runs of letters, single digits and runs of other characters.
White space is dropped. Special tokens written in a text count as one. A null text
counts as empty. An input column named like a result column is replaced.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm.corpus import read_documents, whole_text

CACHED_WORDS = 500_000
# White space of the vocabulary's patterns. Python's own split() also breaks at the
# separators U+001C to U+001F, which those patterns treat as ordinary characters.
WHITE_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
END_OF_WORD = "</w>"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte) if byte in shown else chr(next(others)) for byte in range(256)]


class WordCounter(dict):
    """Tokens by word: a dictionary that works out the words it lacks."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])}
        self.symbols = byte_symbols()
        pattern = next(step["pattern"]["Regex"] for step in spec["pre_tokenizer"]["pretokenizers"]
                       if step["type"] == "Split")
        self.parts = regex.compile(pattern)
        special = sorted((token["content"] for token in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def __missing__(self, word: str) -> int:
        lowered = "".join(char.lower() for char in unicodedata.normalize("NFC", word))
        count = sum(self.merged(part) for part in self.parts.findall(lowered))
        if len(self) < CACHED_WORDS:
            self[word] = count
        return count

    def merged(self, part: str) -> int:
        """Symbols left of one part of a word after all merges."""
        symbols: list[str | None] = [self.symbols[byte] for byte in part.encode()]
        symbols[-1] += END_OF_WORD
        last = len(symbols) - 1
        before = list(range(-1, last))
        after = list(range(1, last + 2))
        ranks = self.ranks
        heap = [(ranks[pair], place, pair) for place, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        left = last + 1
        while heap:
            _, place, pair = heapq.heappop(heap)
            neighbour = after[place]
            if symbols[place] != pair[0] or neighbour > last or symbols[neighbour] != pair[1]:
                continue  # one of the two has been merged since
            symbols[place], symbols[neighbour] = pair[0] + pair[1], None
            left -= 1
            after[place] = follower = after[neighbour]
            if follower <= last:
                before[follower] = place
                if (new := (symbols[place], symbols[follower])) in ranks:
                    heapq.heappush(heap, (ranks[new], place, new))
            if (leader := before[place]) >= 0 and (new := (symbols[leader], symbols[place])) in ranks:
                heapq.heappush(heap, (ranks[new], leader, new))
        return left

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if self.special and self.special.search(text):
            return len(self.special.findall(text)) + sum(map(self.plain, self.special.split(text)))
        return self.plain(text)

    def plain(self, text: str) -> int:
        words = WHITE_SPACE.split(text) if SEPARATORS.search(text) else text.split()
        return sum(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_counter(path: str) -> WordCounter:
    """The counter of a vocabulary, kept by a Python worker from task to task."""
    return WordCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: its id, n_bytes, n_tokens and over_limit."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = word_counter(vocabulary)
        for batch in batches:
            tokens = pa.array([counter.count(text.as_py()) for text in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), tokens], ["id", "n_bytes", "n_tokens"])

    text = whole_text(F.col(text_column))
    sized = docs.select(F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = sized.schema["id"].dataType.simpleString()
    return (sized.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint")
            .select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under the lower-case word vocabulary.

    ``tokenizers`` is the folder of vocabulary files, TOKENIZER_DIR by default; every
    executor must see it.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_documents(spark, tables_dir).select("doc_id", "text"), vocabulary)
