"""Documents whose word shingles overlap, by exact Jaccard similarity.

Equal shingle sets are handled as one. The others are first brought together:
a set is cut into blocks by the range of its shingles' codes, and there are so
many blocks that two similar sets must have some in common, whatever their
differences. Sets with shared blocks form families. Within a family, similar
sets are put into groups, and each group keeps the union of its shingles. How
much of a set lies in that union bounds its overlap with every member, so only
groups that reach the needed overlap are opened and compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.shingles import mix, shingle_set
from marquee.session import shared_dir

#: Sets, and shingles in them, of one part of a family; two parts meet in a task.
PART_SETS, PART_SHINGLES = 1000, 1_000_000
#: Sets in a group that share one union.
GROUP = 16


@lru_cache
def size_classes(percent: int) -> np.ndarray:
    """First sizes of classes so wide that a similar set's size lies in the same
    class or in a neighbouring one."""
    first = [1]
    while first[-1] < 1 << 40:
        first.append(max(first[-1] + 1, -(-first[-1] * 100 // percent)))
    return np.array(first)


def block_levels(codes: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """(least, blocks) of a set for its own size class and, if smaller similar
    sets can be there, for the class below.

    Sets of which the smaller has n shingles differ in at most ``(100 -
    percent) / percent * n`` of them. There are ``spare`` more blocks than
    that, so at least ``spare`` are equal. Empty blocks say nothing and are
    left out; ``least`` of the others must be shared. A set with too many empty
    ones gives its first shingles instead, enough that two such sets share one."""
    n, first = len(codes), size_classes(percent)
    own = int(np.searchsorted(first, n, "right")) - 1
    levels, scarce = [], False
    below = own > 0 and -(-percent * n // 100) < first[own]
    for level in [own, own - 1] if below else [own]:
        differ = (100 - percent) * int(first[level + 1] - 1) // percent
        spare = 1 + differ // 6
        blocks = differ + spare
        place = (codes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(place, prepend=np.uint64(blocks)))
        sums = np.add.reduceat(mix(codes), starts)
        least = spare - (blocks - len(starts))
        scarce |= least < 1
        levels.append((max(least, 1), mix(sums + mix(place[starts] + np.uint64(level << 40)))))
    if scarce:
        levels.append((1, mix(codes[: n - -(-percent * n // 100) + 1])))
    return levels


def similar(shared: np.ndarray, a: np.ndarray, b: np.ndarray | int, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (a + b - shared)


def link_family(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of one set that stands for all sets reachable
    from it through similar sets."""
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    tokens, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    own = lambda i: flat[ends[i] - sizes[i] : ends[i]]
    root = np.arange(len(sets))
    order = np.lexsort((sizes, [s[0] for s in sets]))  # similar sets tend to begin alike
    for k in range(0, len(order), GROUP):
        group = order[k : k + GROUP]
        union = np.zeros(len(tokens), bool)
        for i in group:
            union[own(i)] = True
        within = np.bincount(rows[union[flat]], minlength=len(sets))
        smallest = sizes[group].min()
        # At best a set shares all of ``within`` with one member that has little else.
        open_to = similar(within, sizes, np.maximum(smallest, within), percent)
        for i in group:
            ask = open_to & (root != root[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
            if ask.any():
                mine = np.zeros(len(tokens), bool)
                mine[own(i)] = True
                at = ask[rows]
                shared = np.bincount(rows[at][mine[flat[at]]], minlength=len(sets))
                found = np.flatnonzero(ask & similar(shared, sizes, sizes[i], percent))
                root[np.isin(root, root[found])] = root[i]
    return root


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component) for every (id, text) row.

    Documents link when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` per cent; ``component`` is the smallest
    id reachable. Missing texts and texts without words have no shingles and
    link with nothing. Ids must be unique."""
    shared_dir(documents.sparkSession)
    documents = documents.select("id", "text")

    @F.arrow_udf("n bigint, code bigint, levels array<struct<least: int, blocks: array<bigint>>>")
    def sketch(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(t.as_py(), width) for t in texts]
        levels = [block_levels(s, percent) if len(s) else [] for s in sets]
        every = [level for own in levels for level in own]
        lists = lambda parts, values: pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), values)
        blocks = lists([b for _, b in every], pa.array(np.concatenate([np.empty(0, np.uint64), *(b for _, b in every)]).view(np.int64)))
        codes = [mix(mix(s).sum(keepdims=True)).view(np.int64)[0] if len(s) else 0 for s in sets]
        return pa.StructArray.from_arrays(
            [pa.array([len(s) for s in sets], pa.int64()), pa.array(codes, pa.int64()),
             lists(levels, pa.StructArray.from_arrays([pa.array([x for x, _ in every], pa.int32()), blocks], ["least", "blocks"]))],
            ["n", "code", "levels"])

    sketched = documents.select("id", sketch("text").alias("s")).select("id", "s.*").checkpoint()
    distinct = sketched.where("n > 0").groupBy("n", "code").agg(F.min("id").alias("first"), F.first("levels").alias("levels"))
    blocks = distinct.select("first", F.posexplode("levels").alias("level", "l")).select(
        "first", "level", "l.least", F.explode("l.blocks").alias("block"))
    shared = blocks.groupBy("block").agg(F.min("first").alias("lead"), F.max("first").alias("last")).where("lead < last")
    near = blocks.join(shared.select("block", "lead"), "block").groupBy("first", "level", "least").agg(
        F.count("*").alias("held"), F.collect_set("lead").alias("leads")).where("held >= least")
    families = connected_components(near.select(F.col("first").alias("a"), F.explode("leads").alias("b")))
    linked = _link(documents, families.withColumnRenamed("component", "family"), width, percent)
    groups = connected_components(linked)
    firsts = sketched.where("n > 0").groupBy("n", "code").agg(F.min("id").alias("first")).join(
        groups.withColumnRenamed("id", "first"), "first", "left").select("n", "code", F.coalesce("component", "first").alias("component"))
    return sketched.drop("levels").join(firsts, ["n", "code"], "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))


def _link(documents: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that connect what is similar within families. A large family
    is dealt into parts, and every two parts meet in a task of bounded size."""
    members = documents.join(families, "id").select("id", "text", "family")
    sizes = members.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / PART_SETS), F.ceil(F.sum(F.octet_length("text")) / (6 * PART_SHINGLES))).alias("parts"))
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.col("parts"))
    met = members.join(sizes, "family").withColumn("part", part).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).select(
        "id", "text", "family", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        root = link_family([shingle_set(t, width) for t in group["text"]], percent)
        return pd.DataFrame({"a": ids, "b": ids[root]})[root != np.arange(len(ids))]

    return met.groupBy("family", "low", "high").applyInPandas(link, "a bigint, b bigint")
