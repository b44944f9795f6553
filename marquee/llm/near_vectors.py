"""Near-duplicate vectors: links by cosine, and the groups that links form.

Equal vectors are handled as one. The others are dealt into shards, each shard
is indexed as a small-world graph, and every vector queries every shard of its
label. Before that, a tile's beam is widened until an audit of sample queries
against all vectors of the shard finds enough of the true links. Where samples have
no links, vectors at the least cosine from some of the shard are looked up instead.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import vectors
from marquee.llm.components import connected_components
from marquee.llm.graph_index import GraphIndex

#: Vectors in a shard; queries that an audit looks at; the recall it asks for.
SHARD, AUDITED, RECALL = 20_000, 100, 0.99
#: Nearness is searched with this much slack, then the cosine is verified.
SLACK = 1e-9


def unit(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def probes(data: np.ndarray, within: float) -> np.ndarray:
    """For some of the unit vectors, one that is hardly nearer than ``within``."""
    draws = np.random.default_rng(7)
    near = data[draws.permutation(len(data))[:AUDITED]]
    aside = draws.normal(size=near.shape)
    aside -= (aside * near).sum(axis=1, keepdims=True) * near
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), SLACK)
    cosine = min(within + SLACK, 1.0)
    return unit(cosine * near + np.sqrt(1 - cosine ** 2) * aside)


def audited_beam(index: GraphIndex, queries: np.ndarray, own: np.ndarray, within: float) -> int | None:
    """The first beam of 16, 32, ... that finds enough; None if none does that
    is narrower than the shard, so that the shard must be compared whole.

    ``own`` has each query's own place in the shard, or -1. Recall is a mean over
    queries, so that one large group doesn't hide what small ones miss. Queries
    that link with nothing else say little: their nearest vector is far off, and much
    harder to find than a link. If all are such, probes take their place."""
    picked = np.random.default_rng(7).permutation(len(queries))[:AUDITED]

    def linked(asked: np.ndarray, places: list[int]) -> list[tuple[np.ndarray, set[int]]]:
        others = [(q, {*np.flatnonzero(index.data @ q >= within).tolist()} - {place}) for q, place in zip(asked, places)]
        return [(q, t) for q, t in others if t]

    truth = linked(queries[picked], own[picked].tolist()) or linked(probes(index.data, within), [-1] * AUDITED)
    beam = 16
    while beam < len(index.data):
        found = sum(len(t.intersection(index.search(q, beam, within).tolist())) / len(t) for q, t in truth)
        if found >= RECALL * len(truth):
            return beam
        beam *= 2
    return None


def link_tile(index: GraphIndex, ids: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
              copies: dict[int, int], least: float) -> pd.DataFrame:
    """Per vector of the tile: how many others its query found, and an id that
    it is linked to, directly or through others of the tile."""
    places = {x: k for k, x in enumerate(ids.tolist())}
    own = np.array([places.get(x, -1) for x in query_ids.tolist()])
    beam, root = audited_beam(index, queries, own, least - SLACK), {}

    def top(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    links = np.zeros(len(queries), np.int64)
    for k, (query_id, query) in enumerate(zip(query_ids.tolist(), queries)):
        near = np.arange(len(ids)) if beam is None else index.search(query, beam, least - SLACK)
        near = near[index.data[near] @ query >= least]
        for other in ids[near].tolist():
            if other != query_id:
                links[k] += copies[other]
                a, b = sorted((top(query_id), top(other)))
                root[b] = a
    found = dict(zip(query_ids.tolist(), links.tolist()))
    nodes = [*found, *(x for x in root if x not in found)]
    return pd.DataFrame({"id": nodes, "links": [found.get(x, 0) for x in nodes], "root": [top(x) for x in nodes]})


def near_duplicates(rows: DataFrame, least: float = 0.98, shard: int = SHARD) -> DataFrame:
    """(id, n_links, component) for every (id, label, vector) row.

    Two vectors link when their labels are equal and not missing and their
    cosine is at least ``least``; ``component`` is the smallest id reachable.
    Vectors that are missing, zero or hold missing or non-finite components
    link with nothing, as do vectors of different lengths. Ids must be
    unique."""
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    usable = rows.where(F.col("label").isNotNull() & vectors.is_usable(F.col("vector"))).where(length > 0).select(
        "id", "label", "vector")
    distinct = usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    distinct = distinct.checkpoint()
    packed = vectors.pack(distinct.select(F.col("first").alias("id"), "label", F.size("vector").alias("length"),
                                          F.concat("vector", F.array(F.col("copies").cast("double"))).alias("vector")),
                          ["label", "length"], shard)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["graph"] = [pickle.dumps(GraphIndex(unit(vectors.unpack(r.ids, r.vectors)[1][:, :-1])))
                              for r in batch.itertuples()]
            yield batch

    spread = packed.repartition("label", "length", "block")
    shards = spread.mapInPandas(build, f"{_ddl(packed)}, graph binary").checkpoint()
    tiles = shards.join(shards.select("label", "length", F.col("block").alias("asking"), F.col("ids").alias("query_ids"),
                                      F.col("vectors").alias("query_vectors")), ["label", "length"])

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tile in batch.itertuples():
                ids, held = vectors.unpack(tile.ids, tile.vectors)
                query_ids, asked = vectors.unpack(tile.query_ids, tile.query_vectors)
                copies = dict(zip(ids.tolist(), held[:, -1].astype(int).tolist()))
                yield link_tile(pickle.loads(tile.graph), ids, query_ids, unit(asked[:, :-1]), copies, least)

    found = tiles.repartition("label", "length", "block", "asking").mapInPandas(
        link, "id bigint, links bigint, root bigint").checkpoint()
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    firsts = (distinct.join(found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links")), "first")
              .join(groups.withColumnRenamed("id", "first"), "first", "left")
              .select("label", "vector", (F.col("links") + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "first").alias("component")))
    linked = usable.join(firsts, ["label", "vector"]).select("id", "n_links", "component")
    return rows.select("id").join(linked, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)
