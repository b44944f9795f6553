"""Join helpers: semi joins and row-count audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def semi_join(df: DataFrame, other: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``df`` whose key appears in ``other``; never multiplies rows."""
    return df.join(other.select(F.col(right_key).alias(left_key)), left_key, "left_semi")


def row_count_audit(stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per named stage with its row count, all in one job."""
    parts = [d.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
             for name, d in stages]
    return reduce(DataFrame.unionByName, parts)
