import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barkeep.llm.packing import byte_level_encoding, cut, pack_documents, place_pieces

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(VOCABULARY)


def test_pieces_hold_the_documents_and_fill_sequences(documents, corpus, nothing):
    ids = {i: np.array(LIBRARY.encode(text or "", add_special_tokens=False).ids + [2], "<u4") for i, text, *_ in corpus}
    rows = pack_documents(documents, VOCABULARY, packer_pieces=50).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        assert zlib.crc32(ids[row.doc_id][row.start:row.start + row.length].tobytes()) == row.ids_crc32
        pieces[row.doc_id].append((row.piece, row.start, row.length))
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, own in pieces.items():
        own.sort()
        assert [piece for piece, *_ in own] == list(range(len(own)))
        assert [start for _, start, _ in own] == [0, *np.cumsum([size for *_, size in own])[:-1]]
        assert sum(size for *_, size in own) == len(ids[doc_id]) and all(size == 1024 for *_, size in own[1:])
    assert pieces.keys() == ids.keys()
    for own in sequences.values():
        own.sort()
        assert [offset for offset, _ in own] == [0, *np.cumsum([size for _, size in own])[:-1]]
        assert sum(size for _, size in own) <= 1024
    assert pack_documents(nothing, VOCABULARY).count() == 0


def test_few_sequences_are_wasted():
    lengths = np.random.default_rng(1).integers(1, 700, 20_000)
    sequences, offsets = place_pieces(lengths)
    filled = np.bincount(sequences, lengths)
    assert filled.max() <= 1024 and (offsets + lengths).max() <= 1024
    assert len(filled) <= 1.005 * lengths.sum() / 1024 + 1


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=40))
def test_placement_matches_trying_every_open_sequence(lengths):
    left, rooms = [], []  # room left in each sequence; the room that each piece found

    def squares(room):
        return sum(n * n for gap, n in Counter(room).items() if gap)

    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    for piece in order:
        size = lengths[piece]
        choices = [(squares([*left[:k], room - size, *left[k + 1:]]), room, k) for k, room in enumerate(left) if room >= size]
        if not choices:
            left.append(12)
        _, room, k = min(choices, default=(0, 12, len(left) - 1))
        left[k] -= size
        rooms.append(room)
    sequences, offsets = place_pieces(np.array(lengths, np.int64), 12)
    assert [12 - offsets[piece] for piece in order] == rooms
    assert len(set(sequences)) == len(left)


def test_long_runs_of_blanks(spark):
    text = "a" + " " * 2_000_000 + "b"
    rows = pack_documents(spark.createDataFrame([(1, text)], "doc_id int, text string"), VOCABULARY).collect()
    ids = np.array(LIBRARY.encode(text, add_special_tokens=False).ids + [2], "<u4")
    assert sum(row.length for row in rows) == len(ids)
    assert all(zlib.crc32(ids[row.start:row.start + row.length].tobytes()) == row.ids_crc32 for row in rows)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*"abT's \n\t\x1c\x85\xa0éΣ漢1٣½☃<|>", "<|endoftext|>", "   "]), max_size=30).map("".join))
def test_ids_match_the_library(text):
    ids = byte_level_encoding(VOCABULARY).encode(text, allowed_special="all")
    assert ids == LIBRARY.encode(text, add_special_tokens=False).ids
    assert [len(part) for _, part in cut(np.arange(len(text)), 7)][1:] == [7] * (max(len(text) - 1, 0) // 7)
