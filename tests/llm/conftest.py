"""Small made-up corpora for the corpus operators."""

import random

import pytest

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
          "id string, size string, kept string, text_sha256 string")


def words(rng, n, vocabulary=3000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="session")
def corpus():
    """Rows (doc_id, text, lang, source): copies, near copies, shared passages, ties and empty texts."""
    rng = random.Random(5)
    texts = [" ".join(words(rng, rng.choice([3, 12, 13, 60, 200]))) for _ in range(60)]
    texts += ["", " ", "\n\n", "one", "one", "a b c d", "é 漢字 ß\tx\x0by", "x" * 5000, " ".join(words(rng, 6000))]
    hot = words(rng, 120)
    for _ in range(25):  # a large group of near copies
        changed = list(hot)
        changed[rng.randrange(120)] = "changed" + str(rng.randrange(9))
        texts.append(" ".join(changed))
    texts += [" ".join(hot)] * 20 + [" \n ".join(hot)]
    passage = words(rng, 55)
    texts += [" ".join(words(rng, 40) + passage + words(rng, 30)) for _ in range(10)]
    rows = [(i, text, rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "c", None]))
            for i, text in enumerate(texts)]
    return rows + [(len(rows), None, None, None), (len(rows) + 1, None, "en", "a")]


@pytest.fixture(scope="session")
def documents(spark, corpus):
    """The corpus as a table, with further columns whose names the operators use too."""
    return spark.createDataFrame([(*row, 1, "x", "y", "z", None) for row in corpus], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def odd(spark, corpus):
    """The same with repeated rows and a row without an id."""
    rows = [*corpus, *corpus[:5], (None, "no id here", "en", "a")]
    return spark.createDataFrame([(*row, 1, "x", "y", "z", None) for row in rows], SCHEMA).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
