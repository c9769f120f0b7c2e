"""Hard negatives against a plain loop over all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import hard_negatives


def by_hand(rows, positives=5, negatives=10):
    whole = {i: ([math.floor(x * 256) for x in vector], label) for i, vector, label in rows}
    found = []
    for anchor, (own, label) in whole.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(own, other, strict=True)), i) for i, (other, _) in whole.items() if i != anchor)
        for score, positive in [s for s in scores if whole[s[1]][1] == label][:positives]:
            near = [s for s in scores if whole[s[1]][1] != label and -30 * score <= -100 * s[0] <= -90 * score]
            found += [(anchor, positive, rank, i, -score, -other) for rank, (other, i) in enumerate(near[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_by_hand(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 40)
    random = np.random.default_rng(3)
    rows = [(i, [float(x) for x in scale * (random.normal(size=6) + (i % 3 == 0))], int(i % 4 > 1)) for i in range(150)]
    rows += [(i, rows[0][1], 1) for i in range(150, 180)]  # many equal scores
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("length", F.lit("x"))
    found = hard_negatives.mine_hard_negatives(vectors.unionByName(vectors.limit(20)), F.col("vec_id") % 10 == 0)
    expected = by_hand(rows)
    assert len(expected) > 300
    assert sorted(tuple(r) for r in found.collect()) == expected


@pytest.mark.parametrize("size", [1, 300, 1 << 22, 1 << 40, 1 << 70])
def test_packed_products_are_exact(size):
    random = np.random.default_rng(1)
    kind = np.int64 if size < 1 << 30 else object
    anchors, rows = (np.array([[int(x * size) for x in row] for row in random.uniform(-1, 1, (n, 5))], kind) for n in (4, 9))
    expected = [[sum(int(a) * int(b) for a, b in zip(x, y, strict=True)) for y in rows] for x in anchors]
    assert hard_negatives.packed_products(anchors, rows).tolist() == expected


def test_rows_that_take_no_part(spark):
    good = [1.0, 0.5]
    rows = [(0, good, 1), (1, good, 1), (2, [0.5, 0.25], 2), (3, [0.5, None], 2), (4, [float("nan"), 1.0], 2), (5, None, 2),
            (6, [0.5, 0.25], None), (None, [0.5, 0.25], 2), (7, [0.5], 2), (8, [], 2), (20, [], 1), (30, good, 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    mine = hard_negatives.mine_hard_negatives
    found = [tuple(r) for r in mine(vectors, F.col("vec_id") % 10 == 0).collect()]
    assert found == [(0, 1, 1, 2, 81920, 40960)]
    assert mine(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
