from collections import Counter

import numpy as np

from barkeep.llm.quality import judge_quality, keep_good, steadied_estimates


def statistics(text):
    words = (text or "").encode().split()
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    return (len(words), sum(len(word.decode()) for word in words), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_statistics_match_a_plain_version(spark, odd, nothing):
    # Text made up to repeat windows in every way: runs, overlaps and whole repeats.
    extra = ["a a a a a", "a b c a b c", "a b a b a b a", "x y z\nx y z\n\nx y z", "1 # $ | <a>", "a b c d a b c e b c d"]
    rows = odd.select("doc_id", "text", "lang", "source").union(
        spark.createDataFrame([(1000 + i, text, "en", "a") for i, text in enumerate(extra)], "i int, t string, l string, s string"))
    texts = {r.doc_id: r.text for r in rows.collect()}
    for row in judge_quality(rows).collect():
        n, *_, repeated = want = statistics(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (n < 50 or 2 * repeated > n)
        assert row.kept in (True, False) and not (row.kept and row.base_failed)
    assert judge_quality(nothing).count() == 0


def test_rejects_outliers_of_each_group(spark):
    # Made-up prose, and the same with a symbol after every word.
    def text(i, mark=""):
        return " ".join(f"{'ab' * (1 + (i * 7 + k) % 3)}{k * (i + 3) % 997}{mark}" for k in range(80 + i % 40))

    rows = [(i, text(i, "***" if i % 10 == 0 else ""), "en" if i % 2 else "de", "a") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    assert sorted(r.doc_id for r in keep_good(docs).collect()) == [i for i in range(600) if i % 10]


def plain_steadied(cells):
    """The same weights with numpy, from (size, centre, covariance) of each cell."""
    sizes = np.array([size for size, *_ in cells], float)
    centres, covariances = np.array([c for _, c, _ in cells]), np.array([s for *_, s in cells])
    middle = sizes @ centres / sizes.sum()
    off = centres - middle
    spread = np.einsum("g,gij->ij", sizes, covariances + off[:, :, None] * off[:, None, :]) / sizes.sum()
    return [((n * c + 10 * middle) / (n + 10), np.linalg.inv((n * s + 100 * spread) / (n + 100)))
            for n, c, s in zip(sizes, centres, covariances)]


def test_small_groups_lean_on_all_groups(spark):
    rng = np.random.default_rng(3)
    cells = []
    for size in (1, 4, 50, 3000):
        half = rng.normal(size=(5, 5))
        cells.append((size, rng.normal(size=5), half @ half.T + np.eye(5)))
    rows = [(str(k), size, centre.tolist(), spread.ravel().tolist()) for k, (size, centre, spread) in enumerate(cells)]
    table = spark.createDataFrame(rows, "cell string, size long, centre array<double>, covariance array<double>")
    found = {r.cell: r for r in steadied_estimates(table).collect()}
    for k, (centre, inverse) in enumerate(plain_steadied(cells)):
        assert np.allclose(found[str(k)].centre, centre)
        assert np.allclose(np.reshape(found[str(k)].inverse, (5, 5)), inverse)


def test_one_more_document_changes_no_verdict(spark):
    # Made-up prose in one large group and one that grows past a hundred documents.
    def text(i):
        return " ".join(f"{'ab' * (1 + (i * 7 + k) % 3)}{k * (i + 3) % 997}" for k in range(80 + i % 40))

    def distances(small):
        rows = [(i, text(i), "en", "a" if i < 400 else "b") for i in range(400 + small)]
        docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
        return {r.doc_id: (r.distance, r.kept) for r in judge_quality(docs).collect()}

    before, after = distances(99), distances(100)
    assert all(kept for _, kept in after.values())
    assert all(abs(after[i][0] - distance) < 2 + 0.2 * distance for i, (distance, _) in before.items())
