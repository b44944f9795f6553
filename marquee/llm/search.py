"""Exact search for the vectors with the highest inner products.

Queries and candidates are packed into blocks. Every block of queries meets
every block of candidates in one tile: a matrix product, from which each query
keeps its best few. Lists of one query are then merged in a tree, a bounded
number at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import vectors

QUERIES_PER_BLOCK, CANDIDATES_PER_BLOCK = 1024, 8192
#: Lists of one query that are merged at a time.
FAN_IN = 16
#: Up to here, sums of integers are exact in double precision.
EXACT = 2.0**53


def inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Integer inner products of integer-valued matrices, exact at any size;
    products beyond 64 bits become the nearest 64-bit number."""
    bound = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if bound < EXACT:
        return (queries @ candidates.T).astype(np.int64)
    whole = np.array([[int(x) for x in row] for row in queries], object) @ np.array(
        [[int(x) for x in row] for row in candidates], object).T
    return np.clip(whole, -(2**63), 2**63 - 1).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids, in that order."""
    if len(scores) > k:  # everything at or above the k-th score may be among them
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """For (id, vector) queries, the k candidates (id, vector) with the highest
    inner products: query_id, rank (from 1), id, score.

    Components must be whole numbers. A candidate with the query's own id is
    left out, ties go to smaller ids, and a query with fewer candidates gets
    them all. Only vectors of equal length are compared; missing vectors and
    those with missing or non-finite components take no part."""
    usable = lambda rows: rows.where(vectors.is_usable(F.col("vector"))).select(
        "id", "vector", F.size("vector").alias("length"))
    asked = vectors.pack(usable(queries), ["length"], QUERIES_PER_BLOCK)
    held = vectors.pack(usable(candidates), ["length"], CANDIDATES_PER_BLOCK)
    tiles = asked.select("length", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")).join(
        held, "length").repartition(F.col("length"), F.col("block"), F.xxhash64("query_ids"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tile in batch.itertuples():
                query_ids, q = vectors.unpack(tile.query_ids, tile.query_vectors)
                ids, c = vectors.unpack(tile.ids, tile.vectors)
                scores = inner_products(q, c)
                lists = []
                for query, row in zip(query_ids, scores):
                    other = ids != query
                    at = best(row[other], ids[other], k)
                    lists.append([{"score": s, "other": -i} for s, i in zip(row[other][at].tolist(), ids[other][at].tolist())])
                yield pd.DataFrame({"query_id": query_ids, "block": tile.block, "found": lists})

    found = tiles.mapInPandas(search, "query_id bigint, block bigint, found array<struct<score: bigint, other: bigint>>")
    blocks = held.agg(F.max("block")).first()[0] or 0
    while True:
        found = found.groupBy("query_id", F.floor(F.col("block") / FAN_IN).alias("block")).agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("found")), asc=False), 1, k).alias("found"))
        if blocks < FAN_IN:
            break
        blocks //= FAN_IN
    return found.select("query_id", F.posexplode("found").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), (-F.col("hit.other")).alias("id"), "hit.score")
