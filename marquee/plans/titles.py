"""Title jobs: year repair, resolution, cleaning, imputation and outliers.

Each job is a function of (spark, folder with the source tables) returning a
DataFrame; statistics are fitted eagerly, everything else stays lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import normalize_key, repaired_year
from marquee.operators import impute, titles as T
from marquee.plans.sql import (BOTH_CTE, FILLS_CTE, RESOLVED_CTE, TITLE_ORDER, YEAR_SQL,
                                normalize_key_sql)
from marquee.session import job_dir, shared_dir
from marquee.sources.tables import Tables


def repair_release_year(spark: SparkSession, base: str) -> DataFrame:
    """One release year per title row of both sources."""
    t = Tables(spark, base)
    rows = T.union_title_sources(t.titles, t.hidden_titles)
    return rows.select("source", "index", "tconst", repaired_year().alias("year"))


REPAIR_RELEASE_YEAR_SQL = f"""
SELECT 'titles' AS source, "index", tconst, {YEAR_SQL} AS year FROM titles
UNION ALL
SELECT 'hidden_titles', "index", tconst, {YEAR_SQL} FROM hidden_titles"""


def clean_titles_strict(spark: SparkSession, base: str) -> DataFrame:
    """Complete training titles only: resolved, repaired year, title key, and
    no missing year, runtime or votes."""
    resolved = resolved_titles(Tables(spark, base))
    return (resolved.select("tconst", normalize_key("primaryTitle").alias("movie_name"),
                            repaired_year().alias("year"), "runtimeMinutes", "numVotes", "label")
            .dropna(subset=["year", "runtimeMinutes", "numVotes"]))


CLEAN_TITLES_STRICT_SQL = f"""
WITH {RESOLVED_CTE}
SELECT tconst, {normalize_key_sql('primaryTitle')} AS movie_name, {YEAR_SQL} AS year,
       runtimeMinutes, numVotes, label
FROM resolved
WHERE {YEAR_SQL} IS NOT NULL AND runtimeMinutes IS NOT NULL AND numVotes IS NOT NULL"""


def resolved_titles(t: Tables) -> DataFrame:
    """The training titles resolved to one row per tconst, materialized once
    per job in the shared checkpoint folder: several branches of a job read
    it, and each recomputation would shuffle the whole titles table."""
    if "_resolved" not in t.__dict__:
        shared_dir(t.spark)
        t.__dict__["_resolved"] = T.resolve_titles(t.titles).checkpoint(eager=True)
    return t.__dict__["_resolved"]


def training_fills(resolved: DataFrame) -> impute.TitleFills:
    """Fill values learned from resolved training titles only."""
    return impute.fit_title_fills(T.with_year(resolved))


def cleaned_rows(spark: SparkSession, base: str) -> tuple[DataFrame, impute.TitleFills]:
    """Resolved training rows and all hidden rows with year and title key,
    not yet imputed, plus the training fills."""
    t = Tables(spark, base)
    resolved = resolved_titles(t)
    fills = training_fills(resolved)
    both = T.labelled_and_hidden(resolved_titles(t), t.hidden_titles)
    return T.with_year(both), fills


def clean_titles_imputed(spark: SparkSession, base: str) -> DataFrame:
    """Training and hidden titles cleaned alike, gaps filled from training."""
    rows, fills = cleaned_rows(spark, base)
    out = impute.apply_title_fills(rows, fills)
    return out.select("split", "index", "tconst", normalize_key("primaryTitle").alias("movie_name"),
                      "year", "runtimeMinutes", "numVotes", F.col("label").cast("int").alias("label"))


CLEAN_TITLES_IMPUTED_SQL = f"""
WITH {RESOLVED_CTE}, {FILLS_CTE}, {BOTH_CTE}
SELECT split, "index", tconst, {normalize_key_sql('primaryTitle')} AS movie_name,
       coalesce({YEAR_SQL}, fills.y) AS year, coalesce(runtimeMinutes, fills.r) AS runtimeMinutes,
       coalesce(numVotes, fills.v) AS numVotes, CAST(label AS INTEGER) AS label
FROM both_rows, fills"""


def impute_mean_columns(spark: SparkSession, base: str) -> DataFrame:
    """Runtime and votes of every titles row, gaps filled with column means."""
    rows = Tables(spark, base).titles.select("index", "tconst", "runtimeMinutes", "numVotes")
    return impute.impute_mean(rows, ["runtimeMinutes", "numVotes"])


IMPUTE_MEAN_COLUMNS_SQL = """
SELECT "index", tconst,
       coalesce(runtimeMinutes, (SELECT CAST(trunc(avg(runtimeMinutes)) AS INTEGER) FROM titles)) AS runtimeMinutes,
       coalesce(numVotes, (SELECT avg(numVotes) FROM titles)) AS numVotes
FROM titles"""


def impute_exact_median(spark: SparkSession, base: str) -> DataFrame:
    """Year, runtime and votes of every titles row, gaps filled with exact
    medians truncated to whole numbers."""
    rows = Tables(spark, base).titles.select(
        "index", "tconst", repaired_year().alias("year"), "runtimeMinutes", "numVotes")
    return impute.impute_exact_median(rows, ["year", "runtimeMinutes", "numVotes"])


IMPUTE_EXACT_MEDIAN_SQL = f"""
WITH y AS (SELECT "index", tconst, {YEAR_SQL} AS year, runtimeMinutes, numVotes FROM titles),
m AS (SELECT CAST(trunc(median(year)) AS INTEGER) AS my,
             CAST(trunc(median(runtimeMinutes)) AS INTEGER) AS mr,
             CAST(trunc(median(numVotes)) AS DOUBLE) AS mv FROM y)
SELECT "index", tconst, coalesce(year, my) AS year, coalesce(runtimeMinutes, mr) AS runtimeMinutes,
       coalesce(numVotes, mv) AS numVotes
FROM y, m"""


def impute_approx_median(spark: SparkSession, base: str) -> DataFrame:
    """Votes of every titles row, gaps filled with a sketch median (rank
    error at most a thousandth of the row count)."""
    rows = Tables(spark, base).titles.select("index", "tconst", "numVotes")
    return impute.impute_approx_median(rows, "numVotes", accuracy=1000)


def impute_from_training(spark: SparkSession, base: str) -> DataFrame:
    """Hidden titles with gaps filled from training statistics only."""
    t = Tables(spark, base)
    fills = training_fills(resolved_titles(t))
    hidden = T.with_year(t.hidden_titles)
    return impute.apply_title_fills(hidden, fills).select(
        "index", "split", "tconst", "year", "runtimeMinutes", "numVotes")


IMPUTE_FROM_TRAINING_SQL = f"""
WITH {RESOLVED_CTE}, {FILLS_CTE}
SELECT "index", split, tconst, coalesce({YEAR_SQL}, fills.y) AS year,
       coalesce(runtimeMinutes, fills.r) AS runtimeMinutes, coalesce(numVotes, fills.v) AS numVotes
FROM hidden_titles, fills"""


def runtime_deviation(spark: SparkSession, base: str) -> DataFrame:
    """Each titles row's absolute distance from the exact median runtime."""
    rows = Tables(spark, base).titles.select("index", "tconst", "runtimeMinutes")
    return impute.abs_deviation(rows, "runtimeMinutes", "runtime_dev")


RUNTIME_DEVIATION_SQL = """
SELECT "index", tconst, runtimeMinutes,
       abs(runtimeMinutes - (SELECT median(runtimeMinutes) FROM titles)) AS runtime_dev
FROM titles"""


def outlier_filter(spark: SparkSession, base: str) -> DataFrame:
    """Rows within 5 deviations on runtime, then 2 on votes."""
    rows = Tables(spark, base).titles.select("index", "tconst", "runtimeMinutes", "numVotes")
    first = impute.outlier_filter(rows, "runtimeMinutes", 5.0)
    return impute.outlier_filter(first, "numVotes", 2.0)


OUTLIER_FILTER_SQL = """
WITH p1 AS (SELECT "index", tconst, runtimeMinutes, numVotes FROM titles WHERE runtimeMinutes IS NOT NULL),
d1 AS (SELECT *, abs(runtimeMinutes - (SELECT median(runtimeMinutes) FROM p1)) AS d FROM p1),
k1 AS (SELECT "index", tconst, runtimeMinutes, numVotes FROM d1
       WHERE d <= 5 * (SELECT stddev_samp(d) FROM d1)),
p2 AS (SELECT * FROM k1 WHERE numVotes IS NOT NULL),
d2 AS (SELECT *, abs(numVotes - (SELECT median(numVotes) FROM p2)) AS d FROM p2)
SELECT "index", tconst, runtimeMinutes, numVotes FROM d2
WHERE d <= 2 * (SELECT stddev_samp(d) FROM d2)"""


def distinct_title_rows(spark: SparkSession, base: str) -> DataFrame:
    """Titles rows with exact repeats removed."""
    return Tables(spark, base).titles.distinct()


DISTINCT_TITLE_ROWS_SQL = "SELECT DISTINCT * FROM titles"


def union_title_sources(spark: SparkSession, base: str) -> DataFrame:
    """Both title tables appended by column name."""
    t = Tables(spark, base)
    return T.union_title_sources(t.titles, t.hidden_titles).select(
        "source", "index", "tconst", "primaryTitle", "originalTitle", "startYear", "endYear",
        "runtimeMinutes", "numVotes", "label", "split")


UNION_TITLE_SOURCES_SQL = """
SELECT 'titles' AS source, *, CAST(NULL AS VARCHAR) AS split FROM titles
UNION ALL
SELECT 'hidden_titles', "index", tconst, primaryTitle, originalTitle, startYear, endYear,
       runtimeMinutes, numVotes, CAST(NULL AS BOOLEAN), split FROM hidden_titles"""


def original_title_flag(spark: SparkSession, base: str) -> DataFrame:
    """Whether each title row carries an original-language title."""
    t = Tables(spark, base)
    rows = T.union_title_sources(t.titles, t.hidden_titles)
    return rows.select("source", "index", "tconst",
                       T.has_original_title().alias("has_original_title"))


ORIGINAL_TITLE_FLAG_SQL = r"""
SELECT 'titles' AS source, "index", tconst,
       CASE WHEN originalTitle IS NULL OR originalTitle = '\N' THEN 0 ELSE 1 END AS has_original_title
FROM titles
UNION ALL
SELECT 'hidden_titles', "index", tconst,
       CASE WHEN originalTitle IS NULL OR originalTitle = '\N' THEN 0 ELSE 1 END
FROM hidden_titles"""


def ingest_titles(spark: SparkSession, base: str) -> DataFrame:
    """One clean row per (split, tconst) from both title sources, written as
    a table, with a report of rows read, repeats collapsed and rows kept per
    split written beside it."""
    t = Tables(spark, base)
    folder = job_dir(spark, base, "ingest_titles")
    T.ingest_titles(t.titles, t.hidden_titles).write.mode("overwrite").parquet(f"{folder}/titles")
    clean = spark.read.parquet(f"{folder}/titles")
    read = (t.titles.select(F.lit("train").alias("split"), "tconst")
            .unionByName(t.hidden_titles.select("split", "tconst")))
    report = read.groupBy("split").agg(F.count(F.lit(1)).alias("rows_read")).join(
        clean.groupBy("split").agg(F.count(F.lit(1)).alias("rows_kept")), "split", "full")
    report.select("split", "rows_read", (F.col("rows_read") - F.col("rows_kept")).alias("repeats_collapsed"),
                  "rows_kept").write.mode("overwrite").parquet(f"{folder}/report")
    return clean


INGEST_TITLES_SQL = f"""
WITH u AS (
  SELECT 'train' AS split, * FROM titles
  UNION ALL
  SELECT split, "index", tconst, primaryTitle, originalTitle, startYear, endYear,
         runtimeMinutes, numVotes, NULL FROM hidden_titles),
r AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY split, tconst ORDER BY {TITLE_ORDER}) AS rn
  FROM u) WHERE rn = 1)
SELECT split, "index", tconst, nullif(primaryTitle, '\\N') AS primaryTitle,
       nullif(originalTitle, '\\N') AS originalTitle, {YEAR_SQL} AS year,
       runtimeMinutes, numVotes, label
FROM r"""
