"""Hard negatives against brute force on invented vectors."""

import numpy as np
import pytest

from reelrank.llm import negatives


def brute_force(rows, anchors):
    out = set()
    usable = [(i, label, np.array(v)) for i, label, v, _ in rows if None not in (i, label, v) and None not in v and len(v) and np.isfinite(v).all()]
    for anchor, own, x in usable:
        if anchor not in anchors:
            continue
        scored = sorted((-float(x @ v), i, label) for i, label, v in usable if len(v) == len(x) and i != anchor)
        for p, positive, label in [s for s in scored if s[2] == own][:5]:
            fitting = [(n, i) for n, i, other in scored if other != own and 80 * -p <= 100 * -n <= 100 * -p][:5]
            out |= {(anchor, positive, rank + 1, i, -p, -n) for rank, (n, i) in enumerate(fitting)}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_negatives_equal_brute_force(spark, monkeypatch, small):
    if small:  # many parts and lanes
        for name, size in (("PART_ANCHORS", 7), ("LANE_VECTORS", 40), ("SMALL_LANE", 30)):
            monkeypatch.setattr(negatives, name, size)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 18)) * 3
    rows = [(i, int(rng.integers(4)), np.round(centres[i % 6] + rng.standard_normal(18)).tolist(), 1) for i in range(600)]
    rows += [(600 + i, i % 3, rows[10][2], 1) for i in range(40)]  # ties
    rows += [(1000 + i, i % 2, [1.0, 2.0, float(i % 5)], 1) for i in range(20)]  # another length
    rows += [(2000, None, [1.0] * 18, 1), (2001, 1, None, 1), (2002, 1, [None] * 18, 1), (2003, 1, [float("nan")] * 18, 1), (None, 1, [1.0] * 18, 1), (2004, 1, [], 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>, place int")
    asked = table.where("vec_id % 20 = 0")
    got = [tuple(r) for r in negatives.hard_negatives(table, asked).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, set(range(0, 3000, 20)))
    assert negatives.hard_negatives(table.limit(0), asked).count() == 0


def test_bounds_hold_and_exclude(spark):
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.standard_normal((300, 4)), 8, axis=1) + 0.1 * rng.standard_normal((300, 32))
    summaries = negatives.Summaries(vectors)
    scores = vectors @ vectors[0]
    found = summaries.within(np.arange(300), summaries, 0, 10.0, 20.0)
    assert set(np.flatnonzero((scores >= 10) & (scores <= 20))) <= set(found.tolist()) and len(found) < 100
