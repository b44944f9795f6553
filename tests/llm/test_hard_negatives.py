"""Hard negatives and the cover tree against brute force."""

import numpy as np
import pytest

from marquee.llm.cover_tree import CoverTree
from marquee.llm.hard_negatives import hard_negatives

ODD = [None, [], [None, 1.0], [float("nan"), 1.0], [float("-inf"), 0.0]]


def brute(rows, anchors, positives=5, negatives=3):
    usable = [r for r in rows if r[1] is not None and r[2] and all(x is not None and np.isfinite(x) for x in r[2])]
    out = []
    for a, label, v in (r for r in usable if r[0] in anchors):
        score = lambda w: sum(int(x) * int(y) for x, y in zip(v, w))
        ranked = sorted((-score(w), i, own) for i, own, w in usable if i != a and len(w) == len(v))
        for p, i, _ in [r for r in ranked if r[2] == label][:positives]:
            inside = [r for r in ranked if r[2] != label and -50 * p <= -100 * r[0] <= -95 * p][:negatives]
            out += [(a, i, k + 1, j, -p, -n) for k, (n, j, _) in enumerate(inside)]
    return sorted(out)


def clustered(rng, n, length):
    centres = rng.integers(-40, 41, (n // 30, length))
    return (centres[rng.integers(len(centres), size=n)] + rng.integers(-6, 7, (n, length))).astype(float)


@pytest.mark.parametrize("shard, part", [(4096, 4096), (90, 25)])
def test_equals_brute_force(spark, shard, part):
    rng = np.random.default_rng(3)
    vectors = [*clustered(rng, 500, 8), *rng.integers(-2, 3, (150, 8)).astype(float), *[np.ones(8)] * 60, np.zeros(8)]
    rows = [(i, int(rng.integers(4)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000 + i, 1, v) for i, v in enumerate(ODD)] + [(3000, None, rows[0][2]), (3001, 1, [1.0, 2.0]), (3002, 2, [1.0, 1.0]),
                                                             (3003, 1, [2.0, 1.0])]
    table = spark.createDataFrame([(*r, "more") for r in rows], "id long, label int, vector array<double>, block string")
    got = hard_negatives(table, table.where("id % 5 = 0 or id > 2000"), shard=shard, part=part)
    assert sorted(map(tuple, got.collect())) == brute(rows, {r[0] for r in rows if r[0] % 5 == 0 or r[0] > 2000})


def test_nodes_outside_the_windows_are_skipped():
    rng = np.random.default_rng(4)
    vectors = clustered(rng, 3000, 6)
    tree, compared = CoverTree(np.arange(3000), np.zeros(3000, int), vectors), 0

    def counted(query, start, end):
        nonlocal compared
        compared += end - start
        return CoverTree.scores(tree, query, start, end)

    tree.scores = counted
    low, high = np.array([2000.0, -np.inf]), np.array([2500.0, np.inf])
    for query in vectors[:50]:
        scores = (vectors @ query).astype(int)
        want = [sorted((-s, i) for i, s in enumerate(scores.tolist()) if a <= s <= b)[:4] for a, b in zip(low, high)]
        assert tree.search(query, np.ones(3000, bool), low, high, 4) == want
    assert compared < 0.5 * 50 * 3000


def test_scores_beyond_double_precision():
    vectors = np.array([[2.0**30, 1.0], [2.0**30, 2.0], [2.0**30, 0.0]])
    tree = CoverTree(np.arange(3), np.zeros(3, int), vectors)
    found, = tree.search(vectors[0], np.ones(3, bool), np.array([-np.inf]), np.array([np.inf]), 3)
    assert found == [(-(2**60) - 2, 1), (-(2**60) - 1, 0), (-(2**60), 2)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "id long, label int, vector array<double>")
    assert hard_negatives(none, none).collect() == []
