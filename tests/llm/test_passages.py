import random

from barkeep.llm import passages
from barkeep.llm.passages import WIDTH, remove_repeats


def plain(rows):
    """Keep the first document of every window in a dictionary."""
    first, found = {}, {}
    rows = [(i, (text or "").encode().split()) for i, text, *_ in rows]
    for i, words in sorted(rows):
        for k in range(len(words) - WIDTH + 1):
            first.setdefault(tuple(words[k:k + WIDTH]), i)
    for i, words in rows:
        gone = set()
        for k in range(len(words) - WIDTH + 1):
            if first[tuple(words[k:k + WIDTH])] < i:
                gone.update(range(k, k + WIDTH))
        found[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return found


def as_dict(result):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in result.collect()}


def test_matches_a_plain_version(documents, corpus):
    assert as_dict(remove_repeats(documents)) == plain(corpus)


def test_a_full_sketch_loses_nothing(spark, monkeypatch):
    # Few words, so that windows repeat within and across documents, and a sketch too small for them.
    monkeypatch.setattr(passages, "MOST_CELLS", passages.CHUNK)
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice("ab") for _ in range(rng.randrange(60)))) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    assert as_dict(remove_repeats(docs)) == plain(rows)


def test_neighbours_that_share_one_window(spark):
    # Made-up words; each pair of texts shares one window, which ends the first and begins the second.
    rows = []
    for i in range(0, 40, 2):
        window = " ".join(f"w{i}x{k}" for k in range(WIDTH))
        rows += [(i, window), (i + 1, f"{window} more{i}")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").coalesce(1)
    found = as_dict(remove_repeats(docs))
    assert found == plain(rows)
    assert [found[i][1] for i in range(4)] == [0, WIDTH, 0, WIDTH]


def test_odd_and_empty_tables(odd, nothing):
    rows = remove_repeats(odd).collect()
    assert len(rows) == odd.count()
    assert [r.n_removed for r in rows if r.doc_id is None] == [0]
    assert remove_repeats(nothing).count() == 0
