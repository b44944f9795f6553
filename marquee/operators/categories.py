"""Category values as numbers, most frequent first.

The dictionary is a table: values are counted, ranked by a running count, and joined
back. So columns with very many values, such as people, never pass through the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.stats import running_sum_before


def category_ranks(df: DataFrame, columns: list[str]) -> DataFrame:
    """(name, value, freq, idx) for every value of the text columns: 0 for a column's
    most frequent value, ties in order of the value. Missing values have no row."""
    each = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns])
    counts = df.select(F.explode(each).alias("v")).select("v.*").where(F.col("value").isNotNull()).groupBy("name", "value").agg(
        F.count(F.lit(1)).alias("freq"))
    order = F.struct((-F.col("freq")).alias("less"), "value").alias("order")
    ranked = running_sum_before(counts.select("*", order, F.lit(1).alias("one")), ["name"], "order", "one", "idx")
    return ranked.select("name", "value", "freq", F.col("idx").cast("int").alias("idx"))


class CategoryIndex:
    """Learned from some rows, applied to any: adds ``<column>__idx``. Missing values
    and those not seen before share the index after the last."""

    def __init__(self, df: DataFrame, columns: list[str]):
        self.columns = columns
        self.ranks = category_ranks(df, columns).checkpoint()
        self.sizes = dict.fromkeys(columns, 0) | dict(self.ranks.groupBy("name").count().collect())

    def transform(self, df: DataFrame) -> DataFrame:
        for c in self.columns:
            known = self.ranks.where(F.col("name") == c).select(F.col("value").alias(c), F.col("idx").alias("__found"))
            df = df.join(known, c, "left").withColumn(f"{c}__idx", F.coalesce("__found", F.lit(self.sizes[c])).cast("double")).drop("__found")
        return df
