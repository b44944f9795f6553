"""Profiling and audit jobs: missing values, typed profiles, statistics,
histograms, row-count audits, rank metrics, ordering and category indexes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import NULL_TOKEN, repaired_year
from marquee.operators import stats as S
from marquee.operators.categories import category_ranks
from marquee.operators.joins import row_count_audit
from marquee.operators.stats import running_sum_before
from marquee.plans.sql import RESOLVED_CTE, YEAR_SQL
from marquee.plans.titles import resolved_titles
from marquee.sources.tables import SCHEMAS, Tables

SOURCE_TABLES = ["titles", "hidden_titles", "directing", "writing", "catalogue", "catalogue_files"]


def missing_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Missing values (NULL or the token) per column of every source table."""
    t = Tables(spark, base)
    parts = [S.missing_counts(getattr(t, name), name, NULL_TOKEN) for name in SOURCE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def _missing_sql() -> str:
    parts = []
    for name in SOURCE_TABLES:
        for f in SCHEMAS[name].fields:
            c = f'"{f.name}"'
            if f.dataType.simpleString() == "string":
                miss = f"count(*) FILTER (WHERE {c} IS NULL OR {c} = '\\N')"
                tok = f"count(*) FILTER (WHERE {c} = '\\N')"
            else:
                miss, tok = f"count(*) FILTER (WHERE {c} IS NULL)", "0"
            parts.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, "
                         f"count(*) AS rows, {miss} AS missing, CAST({tok} AS BIGINT) AS token FROM {name}")
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_COUNTS_SQL = _missing_sql()


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Typed profile of every column of every source table."""
    t = Tables(spark, base)
    return reduce(DataFrame.unionByName, [S.profile(getattr(t, n), n) for n in SOURCE_TABLES])


def _profile_sql_aliased() -> str:
    parts = []
    for name in SOURCE_TABLES:
        for f in SCHEMAS[name].fields:
            c = f'"{f.name}"'
            tn = S.type_name(f.dataType)
            if tn in ("int", "bigint", "double"):
                d = f"CAST({c} AS DOUBLE)"
                st = (f"avg({d}) AS mean, stddev_samp({d}) AS stddev, min({d}) AS min_value, "
                      f"max({d}) AS max_value")
            else:
                st = ("NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_value, "
                      "NULL::DOUBLE AS max_value")
            parts.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, '{tn}' AS data_type, "
                         f"count(*) AS rows, count({c}) AS non_null, {st} FROM {name}")
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _profile_sql_aliased()


def column_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean, exact median and sample stddev of year, runtime and votes."""
    rows = Tables(spark, base).titles.select(repaired_year().alias("year"), "runtimeMinutes", "numVotes")
    return S.column_stats(rows, ["year", "runtimeMinutes", "numVotes"])


COLUMN_STATS_SQL = f"""
WITH v AS (SELECT {YEAR_SQL} AS year, CAST(runtimeMinutes AS DOUBLE) AS r, numVotes FROM titles)
SELECT 'year' AS column_name, count(year) AS n, avg(year) AS mean, median(year)::DOUBLE AS median,
       stddev_samp(year) AS stddev FROM v
UNION ALL
SELECT 'runtimeMinutes', count(r), avg(r), median(r)::DOUBLE, stddev_samp(r) FROM v
UNION ALL
SELECT 'numVotes', count(numVotes), avg(numVotes), median(numVotes)::DOUBLE, stddev_samp(numVotes) FROM v"""


def year_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Training rows by release year in 50 equal-width bins."""
    rows = Tables(spark, base).titles.select(repaired_year().alias("year"))
    return S.equal_width_histogram(rows, "year", 50).select("bin", "lo_edge", "hi_edge", "count")


def _hist_sql(values: str, bins: int, group: bool) -> str:
    g = "grp, " if group else ""
    gj = "USING (grp)" if group else "ON TRUE"
    return f"""
WITH v AS ({values}),
r AS (SELECT {g}min(x) AS lo, max(x) AS hi FROM v GROUP BY ALL),
b AS (SELECT {g}CAST(CASE WHEN hi = lo THEN 1 ELSE least(floor((x - lo) * {bins} / (hi - lo)) + 1, {bins}) END AS INTEGER) AS bin
      FROM v JOIN r {gj}),
c AS (SELECT {g}bin, count(*) AS cnt FROM b GROUP BY ALL),
grid AS (SELECT {g}lo, hi, CAST(unnest(range(1, {bins + 1})) AS INTEGER) AS bin FROM r)
SELECT {g}grid.bin, lo + (grid.bin - 1) * (hi - lo) / {bins} AS lo_edge, lo + grid.bin * (hi - lo) / {bins} AS hi_edge,
       coalesce(cnt, 0) AS count
FROM grid LEFT JOIN c USING ({g}bin)"""


YEAR_HISTOGRAM_SQL = _hist_sql(f"SELECT CAST({YEAR_SQL} AS DOUBLE) AS x FROM titles WHERE {YEAR_SQL} IS NOT NULL",
                               50, False)


def votes_histogram_by_group(spark: SparkSession, base: str) -> DataFrame:
    """10-bin vote histograms per label and per hidden split."""
    t = Tables(spark, base)
    labelled = t.titles.where(F.col("label").isNotNull()).select(
        F.when(F.col("label"), "label_true").otherwise("label_false").alias("grp"), "numVotes")
    hidden = t.hidden_titles.select(F.col("split").alias("grp"), "numVotes")
    return S.equal_width_histogram(labelled.unionByName(hidden), "numVotes", 10, group="grp").select(
        "grp", "bin", "lo_edge", "hi_edge", "count")


VOTES_HISTOGRAM_BY_GROUP_SQL = _hist_sql(
    "SELECT CASE WHEN label THEN 'label_true' ELSE 'label_false' END AS grp, numVotes AS x "
    "FROM titles WHERE label IS NOT NULL AND numVotes IS NOT NULL "
    "UNION ALL SELECT split, numVotes FROM hidden_titles WHERE numVotes IS NOT NULL", 10, True)


def join_row_audit(spark: SparkSession, base: str) -> DataFrame:
    """Row counts before and after each cleaning and join stage."""
    from marquee.plans.catalogue import linked_titles
    from marquee.plans.credits import title_credit_inner, title_director_rows

    t = Tables(spark, base)
    linked_train = linked_titles(t, ["movie_id"]).where(F.col("split") == "train")
    return row_count_audit([
        ("titles_rows", t.titles),
        ("resolved_titles", t.titles.select("tconst").distinct()),
        ("linked_titles", linked_train),
        ("matched_titles", linked_train.where(F.col("matched") == 1)),
        ("titles_with_both_credits", title_credit_inner(spark, base)),
        ("title_director_rows", title_director_rows(spark, base)),
        ("hidden_rows", t.hidden_titles),
    ])


def feature_auc(spark: SparkSession, base: str) -> DataFrame:
    """ROC AUC of each raw numeric column against the label."""
    resolved = resolved_titles(Tables(spark, base)).where(F.col("label").isNotNull())
    long = resolved.select(
        "label", F.explode(F.array(
            F.struct(F.lit("year").alias("feature"), repaired_year().cast("double").alias("value")),
            F.struct(F.lit("runtimeMinutes").alias("feature"),
                     F.col("runtimeMinutes").cast("double").alias("value")),
            F.struct(F.lit("numVotes").alias("feature"), F.col("numVotes").alias("value")))).alias("f")
    ).select("label", "f.feature", "f.value")
    found = S.rank_auc(long, "label", "value", group="feature")
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, ("year", "runtimeMinutes", "numVotes")))).alias("feature"))
    none = F.lit(0).cast("long")
    return names.join(found, "feature", "left").select(
        "feature", F.coalesce("n", none).alias("n"), F.coalesce("positives", none).alias("positives"), "auc")


FEATURE_AUC_SQL = f"""
WITH {RESOLVED_CTE},
v AS (SELECT 'year' AS feature, CAST({YEAR_SQL} AS DOUBLE) AS x, CAST(label AS INTEGER) AS y FROM resolved WHERE label IS NOT NULL
      UNION ALL SELECT 'runtimeMinutes', runtimeMinutes, CAST(label AS INTEGER) FROM resolved WHERE label IS NOT NULL
      UNION ALL SELECT 'numVotes', numVotes, CAST(label AS INTEGER) FROM resolved WHERE label IS NOT NULL),
f AS (SELECT * FROM v WHERE x IS NOT NULL),
rk AS (SELECT feature, y, rank() OVER (PARTITION BY feature ORDER BY x) AS r1,
              count(*) OVER (PARTITION BY feature, x) AS ties FROM f),
agg AS (SELECT feature, count(*) AS n, sum(y) AS pos, sum(1 - y) AS neg,
               sum(CASE WHEN y = 1 THEN r1 + (ties - 1) / 2.0 ELSE 0 END) AS rsum FROM rk GROUP BY feature)
SELECT feature, n, CAST(pos AS BIGINT) AS positives,
       CASE WHEN pos > 0 AND neg > 0 THEN (rsum - pos * (pos + 1) / 2.0) / (pos * neg) END AS auc
FROM agg"""


def restore_scoring_order(spark: SparkSession, base: str) -> DataFrame:
    """Each hidden title's 1-based delivery position within its split.

    The position is a range-partitioned running count: a split holds about
    half the rows, so a window partitioned by split would run in one task.
    """
    h = Tables(spark, base).hidden_titles.select("split", "index", "tconst", F.lit(1).alias("one"))
    ranked = running_sum_before(h, ["split"], "index", "one", "before")
    return ranked.select("split", (F.col("before") + 1).cast("long").alias("position"), "index", "tconst")


RESTORE_SCORING_ORDER_SQL = """
SELECT split, row_number() OVER (PARTITION BY split ORDER BY "index") AS position, "index", tconst
FROM hidden_titles"""


def preview_hidden_titles(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The first ``n`` hidden titles by index (a top-k: each task keeps n)."""
    return Tables(spark, base).hidden_titles.orderBy("index").limit(n)


PREVIEW_HIDDEN_TITLES_SQL = 'SELECT * FROM hidden_titles ORDER BY "index" LIMIT 20'


def frequency_index(df: DataFrame, col: str) -> DataFrame:
    """(value, freq, idx): values indexed by falling frequency, ties by value; NULL
    gets the extra index that unseen values share."""
    known = category_ranks(df, [col]).select(F.col("value").alias(col), "freq", "idx").checkpoint()
    missing = df.agg(F.count_if(F.col(col).isNull()).alias("freq")).select(
        F.lit(None).cast("string").alias(col), "freq", F.lit(known.count()).cast("int").alias("idx"))
    return known.unionByName(missing)


def string_index(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue certificates indexed by falling frequency."""
    return frequency_index(Tables(spark, base).catalogue, "certificate")


STRING_INDEX_SQL = """
WITH f AS (SELECT certificate, count(*) AS freq FROM catalogue WHERE certificate IS NOT NULL GROUP BY certificate)
SELECT certificate, freq, CAST(row_number() OVER (ORDER BY freq DESC, certificate) - 1 AS INTEGER) AS idx FROM f
UNION ALL
SELECT NULL, (SELECT count(*) FROM catalogue WHERE certificate IS NULL), CAST((SELECT count(*) FROM f) AS INTEGER)"""


def index_to_label(spark: SparkSession, base: str) -> DataFrame:
    """Class index of the training label by frequency (the decode mapping)."""
    resolved = resolved_titles(Tables(spark, base)).where(F.col("label").isNotNull())
    text = resolved.select(F.when(F.col("label"), "True").otherwise("False").alias("label_text"))
    idx = frequency_index(text, "label_text").where(F.col("label_text").isNotNull())
    return idx.select((F.col("label_text") == "True").alias("label"), "label_text", "freq", "idx")


INDEX_TO_LABEL_SQL = f"""
WITH {RESOLVED_CTE},
f AS (SELECT label, count(*) AS freq FROM resolved WHERE label IS NOT NULL GROUP BY label)
SELECT label, CASE WHEN label THEN 'True' ELSE 'False' END AS label_text, freq,
       CAST(row_number() OVER (ORDER BY freq DESC, label) - 1 AS INTEGER) AS idx
FROM f"""


def label_rate_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Per repaired release year: resolved training titles, how many carry a
    label, the share of those that are highly rated, and hidden titles per
    split - a check for drift between the training and scoring years."""
    t = Tables(spark, base)
    train = resolved_titles(t).select(repaired_year().alias("year"), "label")
    hidden = t.hidden_titles.select(repaired_year().alias("year"), "split")
    per_train = train.groupBy("year").agg(
        F.count(F.lit(1)).alias("train_titles"), F.count("label").alias("labelled"),
        F.avg(F.col("label").cast("double")).alias("positive_share"))
    per_hidden = hidden.groupBy("year").agg(
        F.count_if(F.col("split") == "validation").alias("validation_titles"),
        F.count_if(F.col("split") == "test").alias("test_titles"))
    joined = per_train.join(per_hidden, per_train["year"].eqNullSafe(per_hidden["year"]), "full")
    return joined.select(
        F.coalesce(per_train["year"], per_hidden["year"]).alias("year"),
        F.coalesce("train_titles", F.lit(0)).cast("long").alias("train_titles"),
        F.coalesce("labelled", F.lit(0)).cast("long").alias("labelled"), "positive_share",
        F.coalesce("validation_titles", F.lit(0)).cast("long").alias("validation_titles"),
        F.coalesce("test_titles", F.lit(0)).cast("long").alias("test_titles"))


LABEL_RATE_BY_YEAR_SQL = f"""
WITH {RESOLVED_CTE},
tr AS (SELECT {YEAR_SQL} AS year, count(*) AS train_titles, count(label) AS labelled,
              avg(CAST(label AS DOUBLE)) AS positive_share FROM resolved GROUP BY 1),
hi AS (SELECT {YEAR_SQL} AS year, count(*) FILTER (WHERE split = 'validation') AS validation_titles,
              count(*) FILTER (WHERE split = 'test') AS test_titles FROM hidden_titles GROUP BY 1)
SELECT coalesce(tr.year, hi.year) AS year, coalesce(train_titles, 0) AS train_titles,
       coalesce(labelled, 0) AS labelled, positive_share,
       coalesce(validation_titles, 0) AS validation_titles, coalesce(test_titles, 0) AS test_titles
FROM tr FULL OUTER JOIN hi ON tr.year IS NOT DISTINCT FROM hi.year"""


def training_scoring_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each hidden split's years, runtimes and votes lie from those of the
    training titles that a model learns from, before gaps are filled."""
    t = Tables(spark, base)

    def values(df: DataFrame, *keep: str) -> DataFrame:
        each = {"year": repaired_year(), "runtimeMinutes": F.col("runtimeMinutes"), "numVotes": F.col("numVotes")}
        return df.select(*keep, F.explode(F.array(*[
            F.struct(F.lit(n).alias("feature"), c.cast("double").alias("value")) for n, c in each.items()])).alias("v")).select(*keep, "v.*")

    found = S.distribution_distance(values(resolved_titles(t)), values(t.hidden_titles, "split"), "split")
    return found.withColumnsRenamed({"n_reference": "n_train", "n_group": "n_scoring"})


TRAINING_SCORING_DRIFT_SQL = f"""
WITH {RESOLVED_CTE},
tr AS (SELECT unnest([{{'f': 'year', 'v': CAST({YEAR_SQL} AS DOUBLE)}}, {{'f': 'runtimeMinutes', 'v': CAST(runtimeMinutes AS DOUBLE)}},
                      {{'f': 'numVotes', 'v': numVotes}}], recursive := true) FROM resolved),
sc AS (SELECT split, unnest([{{'f': 'year', 'v': CAST({YEAR_SQL} AS DOUBLE)}}, {{'f': 'runtimeMinutes', 'v': CAST(runtimeMinutes AS DOUBLE)}},
                             {{'f': 'numVotes', 'v': numVotes}}], recursive := true) FROM hidden_titles),
points AS (SELECT DISTINCT g.split, g.f, p.v FROM (SELECT DISTINCT split, f FROM sc) g
           JOIN (SELECT f, v FROM tr UNION SELECT f, v FROM sc) p ON p.f = g.f),
shares AS (SELECT split, f, (SELECT count(*) FROM tr WHERE tr.f = p.f AND tr.v <= p.v) AS a, (SELECT count(v) FROM tr WHERE tr.f = p.f) AS n,
                  (SELECT count(*) FROM sc WHERE sc.split = p.split AND sc.f = p.f AND sc.v <= p.v) AS b,
                  (SELECT count(v) FROM sc WHERE sc.split = p.split AND sc.f = p.f) AS m FROM points p)
SELECT split, f AS feature, any_value(n) AS n_train, any_value(m) AS n_scoring,
       CASE WHEN any_value(n) > 0 AND any_value(m) > 0 THEN max(abs(a / n - b / m)) END AS distance
FROM shares GROUP BY split, f"""
