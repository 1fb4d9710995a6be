from collections import defaultdict

import pytest

from barkeep.llm.mixing import mix_sources, source_targets, take_mix


def plain_targets(sizes, weights, most):
    """Share again and again until no target is above its cap."""
    names = sorted((n for n in sizes if n is not None)) + [n for n in sizes if n is None]
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    left, targets, free = sum(sizes.values()), {}, set(names)
    while free:
        level = left / sum(weight[n] for n in free)
        over = {n for n in free if level * weight[n] > most * sizes[n]}
        if not over:
            return targets | {n: level * weight[n] for n in free}
        targets |= {n: most * sizes[n] for n in over}
        left -= sum(most * sizes[n] for n in over)
        free -= over
    return targets


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, None: 100}, {"a": 1, "b": 2, "c": 1000, "d": 3, "é": 50}, {"z": 7},
                                   {"a": 0, "b": 10, "c": 10}])
def test_targets_match_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert got == pytest.approx(plain_targets(sizes, (5, 2, 1), 3))


def test_sources_come_near_their_targets(spark, odd, nothing):
    rows = [(i, "w " * (1 + i % 7), "ab"[i % 9 == 0]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    taken, targets = defaultdict(int), {}
    for row in mix_sources(docs).collect():
        assert row.taken == row.size * row.copies and row.copies <= 3
        taken[row.source_size] += row.taken
        targets[row.source_size] = row.target
    assert all(abs(taken[s] - targets[s]) <= 7 for s in targets)
    assert sorted(mix_sources(docs).collect()) == sorted(mix_sources(docs.repartition(5)).collect())
    assert mix_sources(odd).count() == odd.count()
    assert mix_sources(nothing).count() == take_mix(nothing).count() == 0


def test_documents_repeat_as_often_as_taken(documents):
    copies = {r.doc_id: r.copies for r in mix_sources(documents).collect()}
    mixed = take_mix(documents)
    assert mixed.columns == documents.columns
    found = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert found == {i: n for i, n in copies.items() if n}
