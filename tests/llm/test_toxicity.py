import math
import random
from collections import Counter, defaultdict

import numpy as np

from barkeep.llm.toxicity import _count, _spans, Evidence, fit_logistic, score_toxicity, span_evidence


def test_finds_unseen_texts_with_learned_expressions(spark, odd, nothing):
    # Made-up words; texts are toxic when they hold words with one of two made-up stems.
    rng = random.Random(2)
    syllables = [a + b for a in "bdfglmnprst" for b in "aeiou"]

    def text(toxic):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 300))]
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = rng.choice(["zwuk", "xohq"]) + rng.choice(syllables)
        return " ".join(words)

    rows = [(i, text(i % 6 == 0), int(i % 6 == 0)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    labels = docs.where("doc_id % 5 > 0").select("doc_id", "toxic")
    unseen = {r.doc_id: r.score for r in score_toxicity(docs, labels).where("doc_id % 5 = 0").collect()}
    right = [(unseen[i] >= 0.7) == bool(toxic) for i, _, toxic in rows if i in unseen]
    assert len(right) == 240 and np.mean(right) > 0.97
    scores = score_toxicity(odd, labels).collect()
    assert len(scores) == odd.count() and all(0 <= r.score <= 1 for r in scores)
    assert score_toxicity(nothing, labels).count() == 0
    assert all(0 <= r.score <= 1 for r in score_toxicity(odd, labels.limit(0)).collect())


def test_logistic_fit_separates():
    x = np.array([[0.0], [1.0], [2.0], [8.0], [9.0], [10.0]])
    w = fit_logistic(x, np.array([0, 0, 0, 1, 1, 1]))
    assert list(w[0] + x[:, 0] * w[1] > 0) == [False] * 3 + [True] * 3


def test_evidence_matches_plain_kneser_ney(spark):
    # Made-up texts of few letters: toxic, ordinary and without a label.
    rng = random.Random(3)
    texts = {kind: "".join(rng.choices("abc ", k=400)) for kind in (1, 0, -1)}
    counts, before = {kind: Counter() for kind in texts}, defaultdict(set)
    for kind, text in texts.items():
        padded = " " * 5 + text + " "
        for end in range(6, len(padded) + 1):
            counts[kind][padded[end - 5:end]] += 1
            before[padded[end - 5:end]].add(padded[end - 6])
    continuations = sum(map(len, before.values()))

    def log_p(expression, kind):
        own = counts[kind]
        backoff = len(before[expression]) / continuations
        return math.log((max(own[expression] - 0.75, 0) + 0.75 * len(own) * backoff) / own.total())

    rows = spark.createDataFrame(list(texts.items()), "toxic int, text string")
    model = span_evidence(rows.mapInArrow(_count, "span bigint, toxic int, n bigint"))
    expressions = sorted(before)
    assert any(not counts[0][e] and not counts[1][e] for e in expressions)
    found = model.of(np.array([_spans(np.frombuffer(e.encode(), np.uint8))[0] for e in expressions]))
    assert np.allclose(found, [log_p(e, 1) - log_p(e, 0) for e in expressions], atol=1e-5)


def test_lookup_finds_every_expression():
    rng = np.random.default_rng(1)
    spans = np.unique(np.concatenate([rng.integers(0, 1 << 40, 50_000), np.arange(50_000) << 16, np.arange(9) + (1 << 39)]))
    known, unknown = spans[::2], spans[1::2]
    model = Evidence(known, np.arange(len(known)), -5.0)
    assert (model.of(known) == np.arange(len(known))).all() and (model.of(unknown) == -5).all()
    assert (Evidence(known[:0], known[:0], 2.0).of(unknown) == 2).all()
