"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the (a, b) links, ``component`` being the
    smallest id that can be reached.

    Links are rewritten until each id points straight at its component's
    smallest id. In turn, larger neighbours are handed to the smallest
    neighbour, then smaller ones; a hub's minimum is a partial aggregate that
    is joined back, so no task gathers a neighbourhood. Rounds grow with the
    logarithm of the longest path. Each round is a checkpoint, which survives
    lost executors."""
    shared_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state = _settle(links)
    while True:
        both = _pairs(links, ("a", "b"), ("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = _pairs(links.join(least, "a"), ("a", "m"), ("b", "m")).where("a <> b").distinct()
        before = state
        links, state = _settle(links)
        if state == before:
            return _pairs(links, ("a", "b"), ("b", "b")).distinct().toDF("id", "component")


def _pairs(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Several (a, b) rows from each row, one for each pair of columns."""
    each = [F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs]
    return rows.select(F.explode(F.array(*each)).alias("p")).select("p.a", "p.b")


def _settle(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links as a checkpoint, and a digest that tells whether they changed."""
    links = links.checkpoint()
    code = F.xxhash64("a", "b").cast("decimal(38,0)")
    return links, tuple(links.agg(F.count("*"), F.sum(code)).first())
