"""Manifests against a plain recursive tree over the same rows."""

import hashlib

import pytest

from marquee.llm import manifest
from pyspark.sql import functions as F

H = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root, and per leaf the siblings of each level from left to right."""
    siblings, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for k in range(0, len(nodes), 8):
            run = nodes[k : k + 8]
            for at, (_, below) in enumerate(run):
                for i in below:
                    siblings[i] += [d for j, (d, _) in enumerate(run) if j != at]
            above.append((H(d for d, _ in run), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], siblings


@pytest.mark.parametrize("count", [1, 2, 7, 8, 9, 63, 64, 65, 100, 513])
def test_positions_in_the_log(count):
    leaves = [str(i) for i in range(count)]
    height = manifest.levels_over(count)
    log = manifest.in_completion_order(leaves, height)
    root, siblings = plain_tree(leaves)
    assert log[-1] == root
    assert [log[manifest.position(0, i, count, height)] for i in range(count)] == leaves
    assert [[x for pair in p for x in pair if x] for p in manifest.sibling_paths(log, count, height)] == [
        [x for x in join_runs(s, i, count)] for i, s in enumerate(siblings)]


def join_runs(siblings, leaf, count):
    """The same siblings with the neighbours on either side of a node joined."""
    at = 0
    while count > 1:
        first = leaf // 8 * 8
        size = min(8, count - first)
        run, at = siblings[at : at + size - 1], at + size - 1
        yield from (x for x in ("".join(run[: leaf - first]), "".join(run[leaf - first :])) if x)
        leaf, count = leaf // 8, -(-count // 8)


def test_proofs_equal_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(manifest, "HEIGHT", 1)  # small builders, so that there are several tiers
    monkeypatch.setattr(manifest, "SPAN", 8)
    rows = [(part, i * 3, H([str(part), str(i)])) for part, n in ((None, 1), ("a", 9), ("b", 200), ("é", 64), ("z", 8), ("zz", 64), ("zzz", 65)) for i in range(n)]
    rows += [("a", 6, H("once more")), ("a", 6, H("once more")), ("b", None, H("no id"))]
    changed = {r[2] for r in rows[::7]}
    table = spark.createDataFrame([(p, i, x, H(x) if x in changed else x) for p, i, x in rows],
                                  "part string, id long, leaf string, found string")
    got = sorted((r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root == r.root) for r in manifest.prove(table).collect())

    order = lambda p: (p is not None, (p or "").encode())
    parts, want = sorted({r[0] for r in rows}, key=order), []
    trees = {p: sorted((r for r in rows if r[0] == p), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for p in parts}
    found = {p: plain_tree([r[2] for r in trees[p]]) for p in parts}
    root, above = plain_tree([found[p][0] for p in parts])
    for k, p in enumerate(parts):
        want += [(r[2], found[p][0], root, H(s + above[k]), r[2] not in changed) for r, s in zip(trees[p], found[p][1])]
    assert got == sorted(want)


def test_row_digests(spark):
    rows = spark.createDataFrame([(1, "é\n", None), (None, "", 5)], "a long, text string, n long")
    got = [r[0] for r in rows.select(manifest.row_digest(F.col("a"), F.col("text"), F.col("n"))).collect()]
    assert got == [H(["1:13:é\n-"]), H(["-0:1:5"])]


def test_an_empty_table_and_a_single_row(spark):
    rows = spark.createDataFrame([("a", 1, "x", "x")], "part string, id long, leaf string, found string")
    assert manifest.prove(rows.where("id = 0")).collect() == []
    assert [tuple(r) for r in manifest.prove(rows).collect()] == [(1, "x", "x", "x", H([]), "x")]
