"""Hard negatives against a plain search; all vectors are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, vector array<long>, LABELS string"


def plain_search(rows, anchors):
    rows = [r for r in rows if None not in r[:3] and None not in r[2]]
    found = []
    for anchor, label, vector, _ in rows:
        if anchor % anchors:
            continue
        near = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label) for i, other, v, _ in rows if i != anchor)
        for high, positive, _ in [n for n in near if n[2]][:5]:
            inside = [n for n in near if not n[2] and 80 * -high <= 100 * -n[0] <= 100 * -high][:5]
            found += [(anchor, positive, rank + 1, i, -high, -score) for rank, (score, i, _) in enumerate(inside)]
    return sorted(found)


@pytest.mark.parametrize("blocks", [(8192, 256), (70, 7)])
def test_negatives_equal_a_plain_search(spark, monkeypatch, blocks):
    monkeypatch.setattr(hn, "BLOCK_ROWS", blocks[0])
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", blocks[1])
    monkeypatch.setattr(hn, "FIRST_STEP", 3)
    rng = random.Random(9)
    centres = [[rng.randint(-90, 90) for _ in range(12)] for _ in range(6)]
    rows = [(i, i % 4, [x + rng.randint(-60, 60) for x in rng.choice(centres)], "x") for i in range(500)]
    rows += [(i, i % 3, centres[0], "x") for i in range(500, 700)]
    rows += [(700, 1, [0] * 12, "x"), (710, 9, centres[1], "x"), (720, 1, [5], "x"), (730, 1, [], "x"), (740, None, [1], "x"), (750, 1, None, "x"), (760, 1, [None, 3], "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in hn.hard_negatives(table, F.col("vec_id") % 10 == 0).collect())
    assert got == plain_search(rows, 10) and len(got) > 500
    assert hn.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_hold_and_dimensions_are_left_out():
    rng = np.random.default_rng(3)
    anchors, rows = rng.integers(-200, 200, (40, 30)), rng.integers(-200, 200, (300, 30))
    anchors[:, 10:] //= 50
    longest = np.sqrt((rows**2).sum(axis=1).max())
    index = hn.AnchorIndex.build(anchors, np.full(40, 200_000.0), longest)
    assert (index.bounds(rows) >= anchors @ rows.T).all()
    assert sum(map(len, index.postings)) < 0.6 * anchors.size
