"""Pack tokenised documents into sequences of fixed length by the sum-of-squares rule.

Documents longer than a sequence are cut into whole sequences, with the remainder as
the first piece. Only pieces shorter than a sequence need packing. They are placed in
order of falling length, each into the open sequence that makes the sum of squares of
the numbers of open sequences per residual gap smallest; of equal choices the
smallest gap wins, and a new sequence is opened when none has room. Keeping the gaps
varied leaves a place for whatever length comes next.

The rule needs only lengths. The texts are tokenised where they are read, and the
pieces (an id and a few numbers) are dealt by hash to packers of about
``packer_pieces`` each. More documents mean more packers, never larger ones, and each
wastes a few sequences at most.

A null text counts as empty; every document, the empty one too, ends with the end id.
Repeated rows are packed as often as they occur. Input columns named like a result
column are replaced.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barkeep.llm.corpus import read_documents, saved, whole_text
from barkeep.llm.token_counts import byte_symbols

LENGTH = 1024
END_ID = 2
PACKER_PIECES = 50_000
# How byte-level vocabularies split text: contractions, then letters, digits and other characters, each with one
# leading space, then white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=1)
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level vocabulary file, kept by a Python worker from task to task."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    byte = {symbol: value for value, symbol in enumerate(byte_symbols())}
    ranks = {bytes(byte[symbol] for symbol in token): number for token, number in spec["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def plain_tokenizer(path: str) -> Tokenizer:
    """The same vocabulary in the slower library that takes any text."""
    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> np.ndarray:
    """Ids of a text. The fast encoder gives up on about a million blanks in a row; such texts go to the other library."""
    try:
        return byte_level_encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(plain_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)


def cut(ids: np.ndarray, length: int = LENGTH) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces of a document with their starts; only the first may be shorter than ``length``."""
    start, stop = 0, (len(ids) - 1) % length + 1
    while start < len(ids):
        yield start, ids[start:stop]
        start, stop = stop, stop + length


def place_pieces(lengths: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by the sum-of-squares rule."""
    sequences, offsets = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_at: list[list[int]] = [[] for _ in range(length + 1)]  # open sequences by residual gap
    counts = np.zeros(length + 1, np.int64)
    opened = 0
    for piece in np.argsort(-lengths, kind="stable"):
        size = int(lengths[piece])
        with_room = counts[size:]
        if size < length and with_room.any():
            # Half the fall in the sum of squares, less what all choices share; an exact fit removes a gap for good.
            fall = 2 * (with_room - counts[:length + 1 - size])
            fall[0] = 2 * with_room[0] + 1
            gap = size + int(np.argmax(np.where(with_room > 0, fall, -4 * len(lengths) - 4)))
            sequence = open_at[gap].pop()
            counts[gap] -= 1
        else:
            gap, sequence = length, opened
            opened += 1
        sequences[piece], offsets[piece] = sequence, length - gap
        if gap > size:
            open_at[gap - size].append(sequence)
            counts[gap - size] += 1
    return sequences, offsets


def token_pieces(docs: DataFrame, vocabulary: str, length: int = LENGTH, end_id: int = END_ID,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of every document: id, piece, start, length and the CRC-32 of their ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(token_ids(text.as_py(), vocabulary), end_id).astype("<u4")
                rows += [(row, number, start, len(part), zlib.crc32(part.tobytes()))
                         for number, (start, part) in enumerate(cut(ids, length))]
            row, piece, start, size, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size),
                 pa.array(crc)], ["id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col(id_column).alias("id"), whole_text(F.col(text_column)).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(docs: DataFrame, vocabulary: str, length: int = LENGTH, end_id: int = END_ID,
                   packer_pieces: int = PACKER_PIECES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: its document, piece, start, length, ids_crc32, sequence_id and offset."""
    pieces = saved(token_pieces(docs, vocabulary, length, end_id, id_column, text_column), "pieces")
    packers = pieces.count() // packer_pieces + 1
    schema = pieces.schema.simpleString()[len("struct<"):-1] + ",sequence_id:bigint,offset:bigint"

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        sequences, offsets = place_pieces(table["length"].to_numpy(), length)
        return (table.drop_columns(["packer"]).append_column("sequence_id", pa.array(sequences * packers + key[0].as_py()))
                .append_column("offset", pa.array(offsets)))

    dealt = pieces.withColumn("packer", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(packers)))
    return dealt.groupBy("packer").applyInArrow(pack, schema).withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document packed into sequences of 1024 tokens.

    ``tokenizers`` is the folder of vocabulary files, TOKENIZER_DIR by default; every
    executor must see it.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_documents(spark, tables_dir).select("doc_id", "text"), vocabulary)
