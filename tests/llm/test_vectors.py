"""Vector search and near-duplicate groups against brute force."""

import numpy as np
import pytest

from marquee.llm.components import connected_components
from marquee.llm.graph_index import GraphIndex
from marquee.llm.near_vectors import audited_beam, near_duplicates, probes, unit
from marquee.llm.search import top_k

ODD = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 0.0], [0.0, 0.0]]


def brute_top_k(queries, candidates, k):
    usable = lambda v: v and all(x is not None and np.isfinite(x) for x in v)
    out = []
    for q, v in queries:
        if usable(v):
            scores = [(-sum(int(a) * int(b) for a, b in zip(v, w)), i) for i, w in candidates
                      if i != q and usable(w) and len(w) == len(v)]
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-3, 4, 2).astype(float).tolist()) for i in range(300)]  # many ties
    rows += [(1000 + i, v) for i, v in enumerate(ODD)] + [(2000, [1.0, 2.0, 3.0]), (2001, [1e9, 1e9]), (2002, [2e9, 1e9 + 1])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    for k in (1, 5, 400):
        assert sorted(map(tuple, top_k(table.where("id % 7 = 0 or id >= 2000"), table, k).collect())) == brute_top_k(
            [r for r in rows if r[0] % 7 == 0 or r[0] >= 2000], rows, k)


def test_top_k_of_nothing(spark):
    none = spark.createDataFrame([], "id long, vector array<double>")
    assert top_k(none, none, 3).collect() == []


@pytest.mark.parametrize("shard", [5000, 150])
def test_near_duplicates_equal_brute_force(spark, shard):
    rng = np.random.default_rng(2)
    rows = []
    for size in [1] * 250 + [2] * 40 + [12] * 4 + [90]:
        centre = rng.normal(size=16)
        rows += [(centre + rng.normal(size=16) * 0.12 * rng.random(), 1 if size > 2 else int(rng.integers(2))) for _ in range(size)]
    rows += [(rows[0][0], 1)] * 60  # one very common vector
    rows = [(i, label, vector.tolist()) for i, (vector, label) in enumerate(rows)]
    rows += [(5000 + i, 1, v) for i, v in enumerate(ODD)] + [(6000, None, rows[0][2]), (6001, None, rows[0][2])]
    table = spark.createDataFrame(rows, "id long, label int, vector array<double>")
    got = {r.id: (r.n_links, r.component) for r in near_duplicates(table, 0.98, shard).collect()}

    used = [r for r in rows if r[0] < 5000]
    unit = np.array([r[2] for r in used])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[1] for r in used])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label[None]) & ~np.eye(len(used), dtype=bool)
    component = np.arange(len(used))
    for _ in used:
        component = np.minimum(component, np.where(linked, component[None], len(used)).min(axis=1))
    assert set(got) == {r[0] for r in rows}
    assert all(got[r[0]] == (0, r[0]) for r in rows if r[0] >= 5000)
    found, true = sum(got[i][0] for i in range(len(used))), int(linked.sum())
    assert 0.98 * true <= found <= true
    assert np.mean([got[i][1] == component[i] for i in range(len(used))]) > 0.99


def test_a_large_group_does_not_hide_missed_pairs():
    class Narrow:
        """Finds large groups with any beam, pairs only from a beam of 64 on."""

        data = np.eye(11)[[0] * 100 + [k // 2 + 1 for k in range(20)]]

        def search(self, query, beam, within):
            near = np.flatnonzero(self.data @ query >= within)
            return near if beam >= 64 else near[: max(1, len(near) - 1)] if len(near) == 2 else near

    index = Narrow()
    assert audited_beam(index, index.data, np.arange(120), 0.98) == 64


def test_vectors_without_links_need_no_wide_search():
    data = unit(np.random.default_rng(3).normal(size=(1500, 64)))
    index = GraphIndex(data)
    assert audited_beam(index, data, np.arange(len(data)), 0.98) <= 32
    near = probes(data, 0.98)
    assert np.allclose((near @ data.T).max(axis=1), 0.98) and (near @ data.T).max(axis=1).min() >= 0.98


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark.createDataFrame([], "id long, label int, vector array<double>")).collect() == []


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 299), (299, 300)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 299: 299, 300: 299}
