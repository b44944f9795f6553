"""Missing-value repair: fit statistics once, apply them lazily anywhere.

Fitting runs small aggregate jobs and returns plain numbers; applying is a
projection with literals, so scoring data never influences its own fills.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.stats import exact_medians, truncate


@dataclass(frozen=True)
class TitleFills:
    """Fill values learned from training titles (already whole numbers)."""

    year: int | None
    runtime: int | None
    votes: float | None


def fit_title_fills(train: DataFrame, year: str = "year", runtime: str = "runtimeMinutes",
                    votes: str = "numVotes") -> TitleFills:
    """Truncated exact median of votes and year, truncated mean of runtime."""
    medians = exact_medians(train, [votes, year])
    mean_runtime = train.agg(F.avg(runtime)).first()[0]
    v = truncate(medians[votes][1])
    return TitleFills(year=truncate(medians[year][1]), runtime=truncate(mean_runtime),
                      votes=None if v is None else float(v))


def apply_title_fills(df: DataFrame, fills: TitleFills, year: str = "year",
                      runtime: str = "runtimeMinutes", votes: str = "numVotes") -> DataFrame:
    """Replaces NULL year, runtime and votes with the fitted values."""
    return df.withColumns({
        year: F.coalesce(F.col(year), F.lit(fills.year).cast("int")),
        runtime: F.coalesce(F.col(runtime), F.lit(fills.runtime).cast("int")),
        votes: F.coalesce(F.col(votes), F.lit(fills.votes).cast("double")),
    })


def fill_with(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Fills NULLs of the named columns with constants, keeping column types
    (fractional fills of integer columns truncate)."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(types[c]))
                           for c, v in values.items() if v is not None})


def impute_mean(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fills each column with its mean over non-NULL values (one aggregate)."""
    means = df.agg(*[F.avg(c).alias(c) for c in cols]).first().asDict()
    return fill_with(df, means)


def impute_exact_median(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fills each column with its exact median, truncated to a whole number."""
    med = exact_medians(df, cols)
    return fill_with(df, {c: truncate(m) for c, (_, m) in med.items()})


def impute_approx_median(df: DataFrame, col: str, accuracy: int = 1000) -> DataFrame:
    """Fills with a sketch median whose rank error is at most 1/``accuracy``
    of the row count; cheaper than the exact median at scale."""
    m = df.agg(F.percentile_approx(col, 0.5, accuracy)).first()[0]
    return fill_with(df, {col: m})


def abs_deviation(df: DataFrame, col: str, out: str) -> DataFrame:
    """Adds each value's absolute distance from the column's exact median."""
    med = exact_medians(df, [col])[col][1]
    return df.withColumn(out, F.abs(F.col(col).cast("double") - F.lit(med).cast("double")))


def outlier_filter(df: DataFrame, col: str, k: float) -> DataFrame:
    """Drops NULL rows, then keeps rows whose absolute deviation from the median is
    at most ``k`` sample standard deviations of those deviations. A single row has no
    such deviation and is dropped."""
    kept = df.where(F.col(col).isNotNull())
    dev = abs_deviation(kept, col, "__dev")
    sd = dev.agg(F.stddev_samp("__dev")).first()[0]
    return dev.where(F.col("__dev") <= F.lit(sd).cast("double") * k).drop("__dev")
