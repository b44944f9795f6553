"""Whole-column statistics, profiles, histograms and rank metrics.

Exact medians count each distinct value, which combines map-side, and find the
middle by a running count over those values. No task or driver ever holds the
whole column, unlike ``percentile``/``median`` aggregates, which buffer every
value of a group in one task.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import shared_dir


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, tuple[int, float | None]]:
    """Exact median (mean of the two middle values for an even count) of each
    column's non-NULL values, with the count: ``{col: (n, median)}``."""
    each = [F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in cols]
    counts = (df.select(F.explode(F.array(*each)).alias("v")).select("v.*").where(F.col("value").isNotNull())
              .groupBy("name", "value").agg(F.count(F.lit(1)).alias("times")))
    ranked = running_sum_before(counts, ["name"], "value", "times", "before")
    totals = ranked.groupBy("name").agg(F.sum("times").alias("n"))
    # The one or two values that hold the middle ranks (n - 1) // 2 and n // 2.
    middle = ranked.join(totals, "name").where(
        (F.col("before") <= F.floor(F.col("n") / 2)) & (F.col("before") + F.col("times") > F.floor((F.col("n") - 1) / 2)))
    found = middle.groupBy("name").agg(F.first("n"), (F.min("value") + F.max("value")) / 2).collect()
    return {c: (0, None) for c in cols} | {name: (n, median) for name, n, median in found}


def exact_median(df: DataFrame, col: str) -> float | None:
    return exact_medians(df, [col])[col][1]


def truncate(x: float | None) -> int | None:
    """Toward zero, as integer columns take fractional fills."""
    return None if x is None else int(math.trunc(x))


def column_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: count, mean, exact median and sample standard deviation."""
    spark = df.sparkSession
    moments = df.agg(*[e for c in cols for e in (
        F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
        F.stddev_samp(F.col(c).cast("double")).alias(f"{c}__sd"))]).first().asDict()
    medians = exact_medians(df, cols)
    rows = [(c, medians[c][0], moments[f"{c}__mean"], medians[c][1], moments[f"{c}__sd"])
            for c in cols]
    return spark.createDataFrame(
        rows, "column_name string, n bigint, mean double, median double, stddev double")


_TYPE_NAMES = {T.StringType: "string", T.IntegerType: "int", T.LongType: "bigint",
               T.DoubleType: "double", T.BooleanType: "boolean", T.FloatType: "float",
               T.ShortType: "smallint", T.ByteType: "tinyint"}
_NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def type_name(dt: T.DataType) -> str:
    return _TYPE_NAMES.get(type(dt), dt.simpleString())


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Typed ``describe()``: one row per column with type, row count, filled
    count and, for numeric columns, mean, sample stddev, min and max.

    All statistics come from one aggregate (one scan), then an unpivot.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    stacks = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"n{i}"))
        if isinstance(f.dataType, _NUMERIC):
            d = c.cast("double")
            aggs += [F.avg(d).alias(f"a{i}"), F.stddev_samp(d).alias(f"s{i}"),
                     F.min(d).alias(f"l{i}"), F.max(d).alias(f"h{i}")]
            stat = [F.col(f"a{i}"), F.col(f"s{i}"), F.col(f"l{i}"), F.col(f"h{i}")]
        else:
            stat = [F.lit(None).cast("double")] * 4
        stacks.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(type_name(f.dataType)).alias("data_type"),
            F.col(f"n{i}").alias("non_null"), stat[0].alias("mean"), stat[1].alias("stddev"),
            stat[2].alias("min_value"), stat[3].alias("max_value")))
    one = df.agg(*aggs)
    return one.select(F.col("__rows").alias("rows"), F.explode(F.array(*stacks)).alias("p")).select(
        F.lit(table_name).alias("table_name"), "p.column_name", "p.data_type", "rows",
        "p.non_null", "p.mean", "p.stddev", "p.min_value", "p.max_value")


def missing_counts(df: DataFrame, table_name: str, token: str) -> DataFrame:
    """Per column: rows, values missing (NULL or, for text, equal to
    ``token``) and token values. One aggregate, then an unpivot."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    stacks = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            is_tok = F.coalesce(c == token, F.lit(False))
            aggs += [F.sum((c.isNull() | is_tok).cast("long")).alias(f"m{i}"),
                     F.sum(is_tok.cast("long")).alias(f"t{i}")]
            tok = F.col(f"t{i}")
        else:
            aggs.append(F.sum(c.isNull().cast("long")).alias(f"m{i}"))
            tok = F.lit(0).cast("long")
        stacks.append(F.struct(F.lit(f.name).alias("column_name"),
                               F.coalesce(F.col(f"m{i}"), F.lit(0).cast("long")).alias("missing"),
                               F.coalesce(tok, F.lit(0).cast("long")).alias("token")))
    one = df.agg(*aggs)
    return one.select(F.col("__rows").alias("rows"), F.explode(F.array(*stacks)).alias("p")).select(
        F.lit(table_name).alias("table_name"), "p.column_name", "rows", "p.missing", "p.token")


def equal_width_histogram(df: DataFrame, value: str, bins: int, group: str | None = None) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins over each group's own
    [min, max]; the maximum falls in the last bin, a constant group in bin 1
    and empty bins are reported with count 0.

    The per-group range is a small aggregate (one row per group) joined back;
    the counting is a partial aggregate, so hot groups do not pile up.
    """
    g = [group] if group else []
    vals = df.where(F.col(value).isNotNull()).select(*g, F.col(value).cast("double").alias("v"))
    rng = vals.groupBy(*g).agg(F.min("v").alias("lo"), F.max("v").alias("hi")).where(F.col("lo").isNotNull())
    width = F.col("hi") - F.col("lo")
    bin_expr = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) * bins / width) + 1, F.lit(bins))).cast("int")
    ranged = vals.join(F.broadcast(rng), g, "inner") if g else vals.crossJoin(F.broadcast(rng))
    counts = ranged.groupBy(*g, bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(*g, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, g + ["bin"], "left").select(
        *g, "bin",
        (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins).alias("lo_edge"),
        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins).alias("hi_edge"),
        F.coalesce(F.col("count"), F.lit(0).cast("long")).alias("count"))


def running_sum_before(df: DataFrame, group: list[str], order: str, value: str,
                       out: str, partitions: int | None = None) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over rows of the same group with a
    smaller ``order`` (rows must be distinct on group and order).

    A global running sum is normally a window without partitioning, which
    runs in one task. Here rows are range-partitioned on (group, order), each
    range's totals are computed, and the running sum within a range is a window
    over that range alone. Only the first group of a range can have begun in an
    earlier one, so at most one offset per range has to be added.
    """
    from pyspark.sql import Window

    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *group, order).withColumn("__pid", F.spark_partition_id())
    # Cut lineage so the range bounds are fixed once for both uses below.
    shared_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    totals = ranged.groupBy("__pid", *group).agg(F.sum(value).alias("__t"))
    ranges = Window.partitionBy(*group).orderBy("__pid")
    offsets = totals.select(
        F.col("__pid").alias("__at"), *[F.col(g).alias(f"__{g}") for g in group],
        F.sum("__t").over(ranges.rowsBetween(Window.unboundedPreceding, -1)).alias("__off"),
        F.lag("__pid").over(ranges).alias("__prev")).where(F.col("__prev").isNotNull()).drop("__prev")
    w = Window.partitionBy("__pid", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = ranged.withColumn("__in", F.coalesce(F.sum(value).over(w), F.lit(0)))
    same = reduce(lambda a, g: a & F.col(g).eqNullSafe(F.col(f"__{g}")), group, F.col("__pid") == F.col("__at"))
    return (inner.join(F.broadcast(offsets), same, "left")
            .withColumn(out, F.coalesce("__off", F.lit(0)) + F.col("__in"))
            .drop("__pid", "__in", "__off", "__at", *[f"__{g}" for g in group]))


def rank_auc(df: DataFrame, label: str, score: str, group: str | None = None) -> DataFrame:
    """Area under the ROC curve per group by the rank-sum formula, ties
    counting one half.

    Scores are first reduced to (value, positives, negatives) counts, which
    combine map-side; the count of negatives below each value is a
    range-partitioned running sum over those distinct values.
    """
    g = [group] if group else []
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        *g, F.col(score).cast("double").alias("s"), F.col(label).cast("int").alias("y"))
    per_value = rows.groupBy(*g, "s").agg(
        F.sum("y").cast("long").alias("pos"), F.sum(1 - F.col("y")).cast("long").alias("neg"))
    ranked = running_sum_before(per_value, g, "s", "neg", "neg_below")
    out = ranked.groupBy(*g).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("pairs"))
    return out.select(
        *g, F.col("n").cast("long").alias("n"), F.col("positives").cast("long").alias("positives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("pairs") / (F.col("positives") * F.col("negatives"))).alias("auc"))


def distribution_distance(reference: DataFrame, others: DataFrame, group: str) -> DataFrame:
    """How far the values of each group lie from a reference, per feature.

    ``reference`` has (feature, value) rows and ``others`` (group, feature, value)
    rows. ``distance`` is the largest difference between the shares of values up to
    any point: 0 for equal distributions, at most 1, NULL when either side has no
    values. Missing values are ignored.

    Values are counted first; the shares come from one running sum over distinct
    values, in whole numbers, so equal distributions give exactly 0."""
    groups = others.select(group, "feature").distinct()
    empty = F.lit(0).cast("long")
    held = reference.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("a"))
    both = groups.join(held, "feature").withColumn("b", empty).unionByName(
        others.where(F.col("value").isNotNull()).groupBy(group, "feature", "value").agg(F.count(F.lit(1)).alias("b")).withColumn("a", empty))
    counts = both.groupBy(group, "feature", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    totals = counts.groupBy(group, "feature").agg(F.sum("a").alias("n_reference"), F.sum("b").alias("n_group"))
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    steps = counts.join(totals, [group, "feature"]).withColumn(
        "step", (whole("a") * whole("n_group") - whole("b") * whole("n_reference")).cast("decimal(38,0)"))
    summed = running_sum_before(steps.select(group, "feature", "value", "step"), [group, "feature"], "value", "step", "before")
    widest = summed.groupBy(group, "feature").agg(F.max(F.abs(F.col("before") + F.col("step"))).cast("double").alias("gap"))
    return groups.join(totals, [group, "feature"], "left").join(widest, [group, "feature"], "left").select(
        group, "feature", F.coalesce("n_reference", empty).alias("n_reference"), F.coalesce("n_group", empty).alias("n_group"),
        F.try_divide("gap", F.col("n_reference").cast("double") * F.col("n_group")).alias("distance"))
