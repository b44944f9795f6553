"""Hard negatives: rows of another label that are nearly as close to an anchor as
its closest rows of the same label.

All rows are dealt into shards, each with a cover tree. Every part of the anchors
meets every shard twice: first for the anchors' positives, then for rows of other
labels whose score lies in the window that each positive's score sets.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.cover_tree import CoverTree
from marquee.llm.vectors import is_usable
from marquee.session import shared_dir

#: Rows of a shard and anchors of a part, on average.
SHARD, PART = 4096, 4096


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95), shard: int = SHARD, part: int = PART) -> DataFrame:
    """For (id, label, vector) anchors, negatives among the (id, label, vector) rows.

    A score is the inner product with the anchor; components must be whole numbers
    and labels integers. An anchor's positives are its ``positives`` best other rows
    of its label. For each of them, the ``negatives`` best rows of other labels
    follow whose score is within ``percent`` of the positive's: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score. Ties go
    to smaller ids; where there are fewer rows, all are returned.

    Missing labels and vectors take no part, nor do vectors that are empty or hold
    missing or non-finite components; vectors of different lengths never meet. Ids
    must be unique."""
    shared_dir(rows.sparkSession)
    usable = lambda table: table.where(F.col("label").isNotNull() & is_usable(F.col("vector"))).select(
        "id", F.col("label").cast("bigint").alias("label"), "vector", F.size("vector").alias("length"))
    rows, anchors = usable(rows), usable(anchors)
    blocks, parts = -(-rows.count() // shard), -(-anchors.count() // part)

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        tree = CoverTree(group["id"].to_numpy(np.int64), group["label"].to_numpy(np.int64), np.stack(group["vector"]).astype(float))
        return pd.DataFrame({"length": group["length"].iloc[:1], "block": group["block"].iloc[:1], "tree": [pickle.dumps(tree)]})

    block = F.pmod(F.xxhash64("id", F.lit("block")), F.lit(max(blocks, 1))).alias("block")
    trees = rows.select("*", block).groupBy("length", "block").applyInPandas(build, "length int, block bigint, tree binary").checkpoint()
    held = trees.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(parts, 1) - 1))))

    def meet(asked: DataFrame, search: Callable[[pd.Series, CoverTree], list[tuple]], schema: str) -> DataFrame:
        """``search`` for every anchor in every shard of its length."""
        columns = [c.split()[0] for c in schema.split(", ")]

        def tile(some: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
            if not len(some) or not len(shard):
                return pd.DataFrame({c: [] for c in columns})
            tree = pickle.loads(shard["tree"].iloc[0])
            return pd.DataFrame([row for anchor in some.itertuples() for row in search(anchor, tree)], columns=columns)

        dealt = asked.withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(max(parts, 1))).cast("int")).withColumn(
            "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(max(blocks, 1) - 1).cast("bigint"))))
        keys = ["length", "block", "part"]
        return dealt.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(tile, schema)

    def same_label(anchor: pd.Series, tree: CoverTree) -> list[tuple]:
        wanted = (tree.labels == anchor.label) & (tree.ids != anchor.id)
        found, = tree.search(anchor.vector, wanted, np.array([-np.inf]), np.array([np.inf]), positives)
        return [(anchor.id, i, -s) for s, i in found]

    def other_labels(anchor: pd.Series, tree: CoverTree) -> list[tuple]:
        score = np.array([p["score"] for p in anchor.positives], np.int64)
        # Whole scores from percent * score / 100 on, and up to it.
        low, high = (np.array([f(int(s)) for s in score], float) for f in (
            lambda s: -(-percent[0] * s // 100), lambda s: percent[1] * s // 100))
        found = tree.search(anchor.vector, tree.labels != anchor.label, low, high, negatives)
        return [(anchor.id, p["positive"], i, p["score"], -s) for p, some in zip(anchor.positives, found) for s, i in some]

    def first(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = meet(anchors, same_label, "anchor bigint, positive bigint, score bigint")
    near = first(near, ["anchor"], "score", "positive", positives).groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list(F.struct("positive", "score")).alias("positives"))
    asked = anchors.join(near, "id").checkpoint()
    found = meet(asked, other_labels, "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint")
    return first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
