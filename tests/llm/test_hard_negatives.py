import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barkeep.llm import hard_negatives
from barkeep.llm.hard_negatives import inner_products, mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, block int, blocks int, score int"


def plain(rows, is_anchor):
    """Compare every anchor with every row."""
    kept = [(i, label, [math.floor(256 * float(x)) for x in vector]) for i, vector, label, *_ in rows
            if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    found = []
    for i, label, vector in kept:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), j, theirs) for j, theirs, other in kept if j != i)
        for positive in [s for s in scored if s[2] == label][:5]:
            within = [s for s in scored if s[2] != label and 30 * -positive[0] <= 100 * -s[0] <= 90 * -positive[0]]
            found += [(i, positive[1], rank + 1, s[1], -positive[0], -s[0]) for rank, s in enumerate(within[:10])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors on a coarse grid, so that many scores tie; some are copies or unusable."""
    rng = random.Random(3)
    found = [(i, [rng.randrange(-4, 9) / 8 for _ in range(12)], rng.choice([0, 0, 0, 1, 2])) for i in range(700)]
    found += [(i, found[0][1], 0) for i in range(700, 900)]
    odd = [None, [], [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, [1.0]]
    found += [(900 + i, vector, 1) for i, vector in enumerate(odd)] + [(950, found[0][1], None)]
    return [(*row, 1, 2, 3) for row in found]


@pytest.mark.parametrize("tile", [(512, 4096), (7, 50)])
def test_matches_a_plain_version(spark, rows, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "ANCHORS", tile[0])
    monkeypatch.setattr(hard_negatives, "ROWS", tile[1])
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, lambda i: i % 20 == 0)


def test_products_of_any_shape_are_exact():
    rng = np.random.default_rng(1)
    for shape in [(1, 1, 1), (33, 64, 65), (130, 70, 257), (64, 0, 64), (200, 128, 300)]:
        a, b = (rng.integers(-10**6, 10**6, (side, shape[1])) for side in shape[::2])
        assert (inner_products(a, b) == a @ b.T).all()


def test_repeated_ids_and_empty_tables(spark, rows):
    twice = spark.createDataFrame(rows + rows[:100] + [(None, [1.0] * 12, 1, 1, 1, 1)], SCHEMA)
    found = mine_hard_negatives(twice, F.col("vec_id") == 40)
    assert sorted(map(tuple, found.collect())) == plain(rows, lambda i: i == 40)
    assert mine_hard_negatives(twice.limit(0), F.col("vec_id") == 40).count() == 0
    assert mine_hard_negatives(twice, F.lit(False)).count() == 0
