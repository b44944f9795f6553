"""Checks of tables against themselves and each other, by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_code(columns: list[str]) -> Column:
    """128 bits that equal rows share. Missing values count, and equal each other."""
    values = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def conflicting_ids(df: DataFrame, key: str, ignored: tuple[str, ...] = ()) -> DataFrame:
    """(id, rows) of ids whose rows are not all equal, leaving out ``ignored`` columns.

    Rows are compared by codes, of which each task passes on only the smallest and
    the largest per id, so neither long texts nor repeats are shuffled."""
    code = row_code([c for c in df.columns if c not in ignored])
    seen = df.select(F.col(key).alias("id"), code.alias("code")).groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("code").alias("least"), F.max("code").alias("most"))
    return seen.where(F.col("least") != F.col("most")).select("id", "rows")


def rows_by_id(tables: dict[str, list[tuple[DataFrame, str]]]) -> DataFrame:
    """Per id, how many rows of each named group of (table, id column) carry it. One
    grouping answers every question of the kind "in this group but not in that"."""
    parts = [df.select(F.col(key).alias("id"), *[F.lit(int(other == name)).alias(other) for other in tables])
             for name, group in tables.items() for df, key in group]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.groupBy("id").agg(*[F.sum(name).alias(name) for name in tables])
