"""Packing of vector tables into blocks that tasks handle as matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Not missing, not empty, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))


def pack(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """Packs (keys, id, vector) rows into blocks of about ``most`` vectors with
    equal keys: ``keys``, ``block`` (0, 1, ... within the keys), ``ids`` and
    ``vectors`` as the bytes of int64 ids and of a float64 matrix.

    The number of blocks per key comes from one small count per key; a row's
    block is drawn from its id, so even a key with most of the rows is spread
    evenly over many groups of bounded size."""
    counts = rows.groupBy(*keys).agg(F.ceil(F.count("*") / most).alias("blocks"))
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys]
    placed = rows.alias("r").join(counts.alias("c"), same).select(
        "r.*", F.pmod(F.xxhash64("r.id", F.lit("block")), F.col("c.blocks")).alias("block"))

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", kind="stable")
        row = {k: [group[k].iloc[0]] for k in [*keys, "block"]}
        row["ids"] = [group["id"].to_numpy(np.int64).tobytes()]
        row["vectors"] = [np.stack(group["vector"].to_numpy()).astype(np.float64).tobytes()]
        return pd.DataFrame(row)

    types = dict(rows.dtypes)
    schema = ", ".join([*(f"{k} {types[k]}" for k in keys), "block bigint, ids binary, vectors binary"])
    return placed.groupBy(*keys, "block").applyInPandas(packed, schema)


def unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, np.int64)
    return found, np.frombuffer(vectors).reshape(len(found), -1)
