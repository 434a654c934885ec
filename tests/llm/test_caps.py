"""Near-duplicate vectors against brute force on invented vectors."""

import numpy as np
import pytest

from reelrank.llm import caps


def brute_force(rows):
    usable = [r for r in rows if None not in r[:3] and None not in r[2] and np.isfinite(r[2]).all() and np.any(r[2])]
    links = {r[0]: set() for r in rows}
    for i, label, v, _ in usable:
        for j, other, w, _ in usable:
            if i != j and label == other and len(v) == len(w) and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                links[i].add(j)
    root = {i: i for i in links}
    while any(root[i] != (least := min([root[i], *(root[j] for j in links[i])])) and [root.update({i: least})] for i in links if i is not None):
        pass
    return {i: (len(found), root[i], root[i] == i) for i, found in links.items()}


@pytest.mark.parametrize("most", [2048, 16])
def test_groups_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(caps, "MOST_COMPARED", most)  # 16: crowded cells are cut into blocks
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((500, 32)).astype("f4")
    for i in range(200, 400):  # chains and clusters of near copies
        vectors[i] = vectors[i - 40] + 0.2 * rng.standard_normal(32)
    vectors[400:460] = vectors[7]
    vectors[460:480] = 3 * vectors[8]
    rows = [(i, i % 2 if i < 400 else 1, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(1000, None, rows[7][2], "x"), (1001, 1, None, "x"), (1002, 1, [0.0] * 32, "x"), (1003, 1, [float("nan")] * 32, "x"), (1004, 1, [None] * 32, "x"), (1005, 1, [1.0], "x"), (1006, 1, [2.0], "x")]
    table = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<float>, copies string")
    got = {r.vec_id: tuple(r)[1:] for r in caps.near_duplicate_vectors(table).collect()}
    assert got == brute_force(rows)
    assert caps.near_duplicate_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("words", [64, 512])
def test_pairs_at_the_limit_share_a_cap(words):
    rng = np.random.default_rng(7)
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.standard_normal((2, 2000, 64)))
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = 0.93 * x + np.sqrt(1 - 0.93**2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    shared = [bool(set(a) & set(b)) for a, b in zip(caps.caps_of(x, words).tolist(), caps.caps_of(y, words).tolist())]
    assert np.mean(shared) > 0.99


def test_best_words_are_found():
    vectors = np.random.default_rng(8).standard_normal((20, 9))
    first, second = caps.codewords(9, 40)
    sums = (vectors[:, :5] @ first)[:, :, None] + (vectors[:, 5:] @ second)[:, None, :]
    assert [set(c) for c in caps.caps_of(vectors, 40).tolist()] == [set(np.argsort(-s.ravel())[: caps.CAPS].tolist()) for s in sums]
