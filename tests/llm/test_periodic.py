import random

import pyarrow as pa
import pytest

from barkeep.llm.periodic import _collapsed, collapse_runs


def plain(text):
    """Try every period at every place."""
    words = (text or "").encode().split()
    n, runs = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                runs.setdefault((start, end + period - start), period)
            start = end + 1
    found = sorted((start, period, length) for (start, length), period in runs.items())
    gone = {place for start, period, length in found for place in range(start + period, start + length)}
    kept = b" ".join(word for place, word in enumerate(words) if place not in gone).decode()
    return n, [(start, length, period) for start, period, length in found], kept


def made_up(seed):
    """Texts of few words, with parts that repeat and some that nearly do."""
    rng = random.Random(seed)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "é é é é é é\x0bé"]
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(1, 6)):
            root = [rng.choice("abcd"[:rng.randrange(1, 5)]) for _ in range(rng.randrange(1, 20))]
            part = root * rng.randrange(1, 9)
            if rng.random() < 0.3:
                part[rng.randrange(len(part))] = "x"
            words += part[:rng.randrange(1, len(part) + 1)]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("seed", range(20))
def test_runs_match_a_plain_search(seed):
    texts = [text or "" for text in made_up(seed)]
    found = _collapsed(pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])).to_pylist()
    assert [(r["n_words"], [tuple(run.values()) for run in r["runs"]], r["kept_text"]) for r in found] == [plain(text) for text in texts]


def test_every_row_of_odd_tables_is_kept(spark, odd, nothing):
    texts = made_up(99)
    rows = [(i, text, "x", "y") for i, text in enumerate(texts)] + [(None, texts[-1], "x", "y")]
    docs = spark.createDataFrame(rows + rows[:9], "doc_id int, text string, runs string, kept_text string").repartition(3)
    found = [(r.doc_id, (r.n_words, [tuple(run) for run in r.runs], r.kept_text)) for r in collapse_runs(docs).collect()]
    assert sorted(found, key=str) == sorted([(i, plain(text)) for i, text, *_ in rows + rows[:9]], key=str)
    assert collapse_runs(odd).count() == odd.count()
    assert collapse_runs(nothing).count() == 0
