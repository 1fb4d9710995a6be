import random

import numpy as np
import pyarrow as pa
import pytest

from barkeep.llm import repeats
from barkeep.llm.repeats import WIDTH, remove_repeated_bytes
from barkeep.llm.suffixes import suffix_array
from tests.llm.conftest import words


def plain(texts):
    """Count every string of WIDTH bytes in a dictionary."""
    texts, seen = [(text or "").encode() for text in texts], {}
    for text in texts:
        for k in range(len(text) - WIDTH + 1):
            seen[text[k:k + WIDTH]] = seen.get(text[k:k + WIDTH], 0) + 1
    found = []
    for text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - WIDTH + 1):
            if seen[text[k:k + WIDTH]] > 1:
                gone[k:k + WIDTH] = b"\1" * WIDTH
        spans = sum(1 for k, x in enumerate(gone) if x and not (k and gone[k - 1]))
        found.append((len(text), sum(gone), spans, bytes(b for b, x in zip(text, gone) if not x)))
    return found


def rows(result):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in result.collect()}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: passages of about WIDTH bytes, repeats within a text, near copies, periods and odd characters."""
    rng = random.Random(6)
    passages = [" ".join(words(rng, 200))[:size] for size in (399, 400, 401, 700)]
    found = [None, "", "x" * 399, "y" * 400, "z" * 401, "ab" * 700, "漢字é" * 90, "漢字é" * 90 + "!"]
    for i in range(120):
        found.append(" ".join(words(rng, rng.randrange(60))) + rng.choice(passages) + "".join(rng.choice("ab ") for _ in range(rng.randrange(90))))
    own = " ".join(words(rng, 150))
    found += [own + "-" + own, " ".join(words(rng, 3000))]
    near = " ".join(words(rng, 250))
    for _ in range(60):
        place = rng.randrange(len(near))
        found.append(near[:place] + "#" + near[place + 1:])
    return found + found[-3:]


@pytest.mark.parametrize("most", [repeats.MOST_PIECES, 3])
def test_matches_a_plain_version(spark, texts, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_PIECES", most)
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id int, text string, kept string").repartition(3)
    found = rows(remove_repeated_bytes(docs))
    assert [found[i] for i in range(len(texts))] == plain(texts)


def test_odd_and_empty_tables(odd, nothing):
    assert remove_repeated_bytes(odd).count() == odd.count()
    assert remove_repeated_bytes(nothing).count() == 0


def test_suffix_arrays_are_sorted():
    rng = random.Random(1)
    for _ in range(3000):
        symbols = [rng.randrange(rng.randrange(1, 5)) for _ in range(rng.randrange(40))]
        symbols = (symbols[:rng.randrange(1, 40)] * 9)[:60]
        assert suffix_array(np.array(symbols, np.int64)).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_parts_hold_every_string_of_a_long_text_once(monkeypatch):
    monkeypatch.setattr(repeats, "SLICE_BYTES", 1000)
    text = " ".join(words(random.Random(3), 1500))
    batch = pa.RecordBatch.from_arrays([pa.array(["short", text])], ["text"])
    monkeypatch.setattr(repeats, "text_slices", lambda batch, column: (batch.slice(i, 1) for i in range(len(batch))))
    found = [(row, offset + start) for rows_, offsets, part in repeats._parts(batch) for row, offset in zip(rows_, offsets)
             for start in part.windows(WIDTH)]
    assert found == [(1, start) for start in range(len(text) - WIDTH + 1)]
