"""A manifest of a data set: a Merkle tree kept as a log, and proofs from it.

Every row has a digest, and every eight neighbours become one digest above
them, up to a single root. Aligned builders each take a span of leaves and write
all nodes over it in the order in which they are complete, children before
parents. In that order a node's position follows from the sizes of the subtrees
before it, so a proof's siblings are looked up without a search or an index.
The tops of the spans are the leaves of the next tier.

Rows lie in parts, such as languages. A part's root is its subroot; the subroots
are the leaves of one more tree, whose root stands for everything.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.stats import running_sum_before
from marquee.session import scratch_path

#: Nodes that become one node above, and levels over the leaves of one builder.
FAN, HEIGHT = 8, 4
SPAN = FAN**HEIGHT
#: Left and right siblings of a node and of the nodes above it, from the bottom.
PATH = "array<struct<before: string, after: string>>"


def digest(parts: Iterable[str]) -> str:
    """SHA-256 of texts end to end, as lowercase hex."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value's length in bytes, a colon and the value; ``-``
    for a missing value. No two different rows give the same input."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def levels_over(leaves: int) -> int:
    """Levels until a single node remains: none over one leaf."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN), levels + 1
    return levels


def in_completion_order(leaves: list[str], height: int) -> list[str]:
    """All nodes of a tree of ``height`` levels over the leaves. A node is written
    as soon as its last child is; at the end, runs that are short are closed."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height + 1)]

    def write(node: str, level: int) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < height and len(waiting[level]) == FAN:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        write(digest(run), level + 1)

    for leaf in leaves:
        write(leaf, 0)
    for level in range(height):
        if waiting[level]:
            close(level)
    return log


def position(level: int, index: int, leaves: int, height: int) -> int:
    """Where a node stands in the log of a tree: after everything that is complete
    with its last leaf, but for the nodes above it."""
    last = min((index + 1) * FAN**level, leaves)
    return sum(-(-last // FAN**k) for k in range(height + 1)) - (height - level) - 1


def sibling_paths(log: list[str], leaves: int, height: int) -> list[list[tuple[str, str]]]:
    """For every leaf the siblings (before, after) at each level up to the top."""
    paths: list[list[tuple[str, str]]] = [[]]  # of the top; then level by level down
    for level in reversed(range(height)):
        above, paths = paths, []
        for parent, rest in enumerate(above):
            ends = min((parent + 1) * FAN, -(-leaves // FAN**level))
            run = [log[position(level, k, leaves, height)] for k in range(parent * FAN, ends)]
            paths += [[("".join(run[:k]), "".join(run[k + 1 :])), *rest] for k in range(len(run))]
    return paths


def folded(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root that a leaf and its siblings give."""
    for before, after in path:
        leaf = digest((before, leaf, after))
    return leaf


class MerkleLog:
    """Trees over (tree, slot, leaf) rows, slots counting from 0 without gaps.

    Written under ``folder`` as one table a tier: ``tree``, ``span``, ``leaves``,
    ``height`` and the ``log`` of each builder. A tier has one row for every 4096
    of the tier below, and no task holds more than one span."""

    def __init__(self, leaves: DataFrame, folder: str):
        self.tiers: list[DataFrame] = []
        spark = leaves.sparkSession
        most = leaves.agg(F.max("slot")).first()[0]
        top = F.element_at("log", -1)
        while most is not None:
            path = f"{folder}/tier={len(self.tiers)}"
            _spans(leaves).write.parquet(path)
            self.tiers.append(spark.read.parquet(path))
            leaves = self.tiers[-1].where("not whole").select("tree", F.col("span").alias("slot"), top.alias("leaf"))
            most = most // SPAN if most >= SPAN - 1 else None
        whole = [t.where("whole").select("tree", top.alias("root")) for t in self.tiers]
        self.roots = reduce(DataFrame.unionByName, whole) if whole else spark.createDataFrame([], "tree string, root string")

    def spans_with_paths(self, above: DataFrame) -> DataFrame:
        """The lowest tier with ``above``, the siblings over each span, and ``root``,
        its tree's. The given (tree, root, above) rows continue the paths beyond the
        trees' own roots."""
        upper = None
        for tier in reversed(self.tiers):
            spans = tier.where("whole").join(above, "tree")
            if upper is not None:
                spans = spans.unionByName(tier.where("not whole").join(upper, ["tree", "span"]))
            upper = paths(spans).withColumnsRenamed({"slot": "span", "path": "above"})
        return spans


def _spans(leaves: DataFrame) -> DataFrame:
    """One row for each span. A tree that doesn't fill its first one is ``whole``; a
    full first span goes on to the next tier, though it may turn out to be alone."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("slot")
        whole = len(group) < SPAN and group["span"].iloc[0] == 0
        height = levels_over(len(group)) if whole else HEIGHT
        return pd.DataFrame({"tree": group["tree"].iloc[:1], "span": group["span"].iloc[:1], "whole": whole, "leaves": len(group),
                             "height": height, "log": [in_completion_order(group["leaf"].tolist(), height)]})

    return leaves.withColumn("span", F.floor(F.col("slot") / SPAN)).groupBy("tree", "span").applyInPandas(
        build, "tree string, span bigint, whole boolean, leaves int, height int, log array<string>")


def paths(spans: DataFrame) -> DataFrame:
    """(tree, slot, root, path) of every leaf of spans with their paths ``above``."""

    def each(group: pd.DataFrame) -> pd.DataFrame:
        span = group.iloc[0]
        found = [_rows(p, span["above"]) for p in sibling_paths(list(span["log"]), int(span["leaves"]), int(span["height"]))]
        return pd.DataFrame({"tree": span["tree"], "slot": span["span"] * SPAN + range(len(found)), "root": span["root"], "path": found})

    return spans.groupBy("tree", "span").applyInPandas(each, f"tree string, slot bigint, root string, path {PATH}")


def _rows(path: list[tuple[str, str]], above: Iterable[dict]) -> list[dict]:
    return [{"before": b, "after": a} for b, a in path] + [dict(x) for x in above]


def prove(rows: DataFrame) -> DataFrame:
    """Builds the manifest of (part, id, leaf, found) rows and checks each row.

    ``leaf`` is the digest that the manifest records, ``found`` that of the row as
    it is now. Returns id, leaf, ``subroot``, ``root``, ``proof_sha256`` (digest of
    the siblings, from the leaf's to those below the root, left to right) and
    ``folded_root``, the root that ``found`` gives with these siblings: it equals
    ``root`` when the row is unchanged.

    Parts are in order of their value, a missing one first; rows in order of id,
    then of digest, so that repeated ids have a fixed place. An empty table has
    no rows. The log stays in the session's shared folder."""
    folder = scratch_path(rows.sparkSession, "manifest")
    one = F.lit(1).alias("one")
    tree = F.coalesce(F.concat(F.lit("="), "part"), F.lit("")).alias("tree")  # a missing part sorts first
    placed = running_sum_before(rows.select(tree, F.struct("id", "leaf", "found").alias("row"), one), ["tree"], "row", "one", "slot")
    placed = placed.select("tree", F.col("slot").cast("bigint").alias("slot"), "row.*").checkpoint()
    log = MerkleLog(placed.select("tree", "slot", "leaf"), f"{folder}/rows")
    if not log.tiers:
        return placed.select("id", "leaf", *[F.lit(None).cast("string").alias(c) for c in ("subroot", "root", "proof_sha256", "folded_root")])

    parts = running_sum_before(log.roots.select("tree", F.col("root").alias("leaf"), one), [], "tree", "one", "slot").select(
        F.col("tree").alias("part"), F.lit("").alias("tree"), F.col("slot").cast("bigint").alias("slot"), "leaf").checkpoint()
    top = MerkleLog(parts.drop("part"), f"{folder}/parts")
    root = top.roots.first()["root"]
    over_parts = paths(top.spans_with_paths(top.roots.select("*", F.array().cast(PATH).alias("above")))).select("slot", F.col("path").alias("above"))
    spans = log.spans_with_paths(parts.join(over_parts, "slot").select(F.col("part").alias("tree"), F.col("leaf").alias("root"), "above"))

    def check(members: pd.DataFrame, span: pd.DataFrame) -> pd.DataFrame:
        span = span.iloc[0]
        members = members.sort_values("slot")
        above = [(x["before"], x["after"]) for x in span["above"]]
        found = [p + above for p in sibling_paths(list(span["log"]), int(span["leaves"]), int(span["height"]))]
        return pd.DataFrame({
            "id": members["id"], "leaf": members["leaf"], "subroot": span["root"], "root": root,
            "proof_sha256": [digest(x for pair in p for x in pair) for p in found],
            "folded_root": [folded(leaf, p) for leaf, p in zip(members["found"], found)]})

    members = placed.withColumn("span", F.floor(F.col("slot") / SPAN))
    return members.groupBy("tree", "span").cogroup(spans.groupBy("tree", "span")).applyInPandas(
        check, f"id {dict(placed.dtypes)['id']}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
