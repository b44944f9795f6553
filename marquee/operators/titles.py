"""Title cleaning: resolving repeated rows, repairing years and combining the
labelled and hidden sources.

Resolution picks one row per key with a min-over-struct aggregate rather than
a ranking window: the aggregate combines map-side, so one hot key (a third of
all rows) is reduced in every task before the shuffle instead of landing
whole in one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import NULL_TOKEN, repaired_year

TITLE_COLUMNS = ["index", "tconst", "primaryTitle", "originalTitle", "startYear",
                 "endYear", "runtimeMinutes", "numVotes"]


def keep_best(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the row smallest by ``order`` and then by all of
    its columns in table order (NULL first), so no ties remain.

    Exact repeats collapse. Columns and their order are kept.
    """
    cols = df.columns
    rank = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)],
                    F.struct(*[F.col(c) for c in cols]).alias("row"))
    return df.groupBy(*keys).agg(F.min(rank).alias("best")).select(
        *[F.col(f"best.row.{c}").alias(c) for c in cols])


def most_votes_first(votes: str = "numVotes", index: str = "index") -> list[Column]:
    """Order that prefers the most votes (NULL lowest), then the smallest index."""
    return [F.col(votes).isNull(), -F.col(votes), F.col(index)]


def resolve_titles(titles: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per tconst (or ``keys``): the later copy with most votes wins."""
    return keep_best(titles, keys or ["tconst"], most_votes_first())


def with_year(df: DataFrame, name: str = "year") -> DataFrame:
    """Adds the repaired release year (start year, else end year)."""
    return df.withColumn(name, repaired_year())


def labelled_and_hidden(resolved: DataFrame, hidden: DataFrame) -> DataFrame:
    """Resolved training titles (split ``train``) and every hidden row, with a
    common column set: split, index, tconst, the title columns and label."""
    train = resolved.withColumn("split", F.lit("train"))
    scoring = hidden.withColumn("label", F.lit(None).cast("boolean"))
    cols = ["split"] + TITLE_COLUMNS + ["label"]
    return train.select(*cols).unionByName(scoring.select(*cols))


def union_title_sources(titles: DataFrame, hidden: DataFrame) -> DataFrame:
    """Appends both title tables by column name, tagging each row's source."""
    return (titles.withColumn("source", F.lit("titles"))
            .unionByName(hidden.withColumn("source", F.lit("hidden_titles")),
                         allowMissingColumns=True))


def ingest_titles(titles: DataFrame, hidden: DataFrame) -> DataFrame:
    """One clean row per (split, tconst): tokens become NULL, the year is
    repaired and repeated rows resolve to the copy with most votes."""
    both = union_title_sources(titles, hidden).withColumn(
        "split", F.coalesce(F.col("split"), F.lit("train")))
    resolved = keep_best(both.drop("source"), ["split", "tconst"], most_votes_first())

    def tok(c: str) -> Column:
        return F.when(F.col(c) != NULL_TOKEN, F.col(c)).alias(c)

    return resolved.select(
        "split", "index", "tconst", tok("primaryTitle"), tok("originalTitle"),
        repaired_year().alias("year"), "runtimeMinutes", "numVotes", "label")


def has_original_title(col: str = "originalTitle") -> Column:
    """1 when the original-language title is present (not NULL, not the token)."""
    return F.coalesce((F.col(col) != NULL_TOKEN).cast("int"), F.lit(0))
