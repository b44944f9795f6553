"""Catalogue jobs: text routines over titles, catalogue features, key
winners, record linkage and the merged catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.flags import certificate_flags, genre_flags
from marquee.functions.text import (count_items, first_int, normalize_key, strip_accents,
                                    strip_punctuation)
from marquee.operators import catalogue as K, titles as T
from marquee.plans.sql import (BOTH_CTE, CAT_COLS, CAT_ORDER, LINK_CTE, PRIORITY_CTE,
                                RESOLVED_CTE, WINNERS_CTE, YEAR_SQL, certificate_flags_sql,
                                first_int_sql, genre_flags_sql, normalize_key_sql)
from marquee.plans.titles import resolved_titles
from marquee.session import job_dir
from marquee.sources.tables import Tables


def title_texts(t: Tables) -> DataFrame:
    """Distinct non-NULL title texts of both title tables and the catalogue."""
    return (t.titles.select(F.col("primaryTitle").alias("text"))
            .unionByName(t.hidden_titles.select(F.col("primaryTitle").alias("text")))
            .unionByName(t.catalogue.select(F.col("movie_name").alias("text")))
            .where(F.col("text").isNotNull()).distinct())


TEXTS_CTE = """texts AS (
  SELECT primaryTitle AS text FROM titles UNION SELECT primaryTitle FROM hidden_titles
  UNION SELECT movie_name FROM catalogue)"""


def normalize_title_key(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct title text with its link key."""
    return title_texts(Tables(spark, base)).select("text", normalize_key("text").alias("name_key"))


NORMALIZE_TITLE_KEY_SQL = f"""
WITH {TEXTS_CTE}
SELECT text, {normalize_key_sql('text')} AS name_key FROM texts WHERE text IS NOT NULL"""


def strip_title_accents(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct title text without combining accent marks."""
    return title_texts(Tables(spark, base)).select("text", strip_accents("text").alias("stripped"))


def strip_title_punctuation(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct title text without ASCII punctuation."""
    return title_texts(Tables(spark, base)).select(
        "text", strip_punctuation("text").alias("stripped"))


STRIP_TITLE_PUNCTUATION_SQL = f"""
WITH {TEXTS_CTE}
SELECT text, regexp_replace(text, '[!-/:-@\\[-`{{-~]', '', 'g') AS stripped
FROM texts WHERE text IS NOT NULL"""


def parse_catalogue_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Distinct runtime and year texts with their first integer."""
    c = Tables(spark, base).catalogue
    runtime = c.select(F.lit("runtime").alias("column_name"), F.col("runtime").alias("text"))
    year = c.select(F.lit("year").alias("column_name"), F.col("year").alias("text"))
    return (runtime.unionByName(year).where(F.col("text").isNotNull()).distinct()
            .select("column_name", "text", first_int("text").alias("value")))


PARSE_CATALOGUE_NUMBERS_SQL = f"""
WITH v AS (SELECT DISTINCT 'runtime' AS column_name, runtime AS text FROM catalogue WHERE runtime IS NOT NULL
           UNION SELECT DISTINCT 'year', year FROM catalogue WHERE year IS NOT NULL)
SELECT column_name, text, {first_int_sql('text')} AS value FROM v"""


def count_cast_members(spark: SparkSession, base: str) -> DataFrame:
    """Distinct star lists with their number of names."""
    c = Tables(spark, base).catalogue
    return (c.select("star").where(F.col("star").isNotNull()).distinct()
            .select("star", count_items("star").alias("cast_size")))


COUNT_CAST_MEMBERS_SQL = """
SELECT DISTINCT star, CAST(length(star) - length(replace(star, ',', '')) + 1 AS INTEGER) AS cast_size
FROM catalogue WHERE star IS NOT NULL"""


def genre_flags_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct genre lists with 17 substring genre flags."""
    c = Tables(spark, base).catalogue
    return c.select("genre").distinct().select("genre", *genre_flags("genre"))


GENRE_FLAGS_SQL = f"""
SELECT genre, {genre_flags_sql('genre')} FROM (SELECT DISTINCT genre FROM catalogue)"""


def certificate_flags_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct certificates with five one-hot flags."""
    c = Tables(spark, base).catalogue
    return c.select("certificate").distinct().select("certificate", *certificate_flags("certificate"))


CERTIFICATE_FLAGS_SQL = f"""
SELECT certificate, {certificate_flags_sql('certificate')}
FROM (SELECT DISTINCT certificate FROM catalogue)"""


def prepare_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Every catalogue row as link keys and numeric features."""
    return K.prepare_catalogue(Tables(spark, base).catalogue)


PREPARE_CATALOGUE_SQL = f"""
SELECT movie_id, source_file, {normalize_key_sql('movie_name')} AS name_key,
       {first_int_sql('runtime')} AS runtime_min, {first_int_sql('year')} AS year_num,
       CAST(length(star) - length(replace(star, ',', '')) + 1 AS INTEGER) AS cast_size, gross,
       {genre_flags_sql('genre')}, {certificate_flags_sql('certificate')}
FROM catalogue"""


def catalogue_key_winners(spark: SparkSession, base: str) -> DataFrame:
    """One catalogue row per link key, preferring higher-priority files."""
    t = Tables(spark, base)
    return K.key_winners(t.catalogue, t.catalogue_files).select(
        "name_key", "runtime_min", "year_num", "movie_id", "source_file", "priority", "candidates")


CATALOGUE_KEY_WINNERS_SQL = f"""
WITH {PRIORITY_CTE}, {WINNERS_CTE}
SELECT name_key, runtime_min, year_num, movie_id, source_file, priority, candidates FROM winners"""


def linked_titles(t: Tables, keep: list[str]) -> DataFrame:
    """Resolved training titles and hidden titles, before imputation, each
    with its matched catalogue row's ``keep`` columns (or NULLs)."""
    rows = T.with_year(T.labelled_and_hidden(resolved_titles(t), t.hidden_titles))
    return K.link_titles(rows, K.key_winners(t.catalogue, t.catalogue_files, keep), keep)


def link_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Every title linked to at most one catalogue row without ids."""
    linked = linked_titles(Tables(spark, base), ["movie_id", "source_file"])
    return linked.select("split", "index", "tconst", "matched",
                         F.col("movie_id").alias("cat_movie_id"),
                         F.col("source_file").alias("cat_source_file"))


LINK_CATALOGUE_SQL = f"""
WITH {RESOLVED_CTE}, {BOTH_CTE}, {PRIORITY_CTE}, {WINNERS_CTE}, {LINK_CTE}
SELECT split, "index", tconst, matched, cat_movie_id, cat_source_file FROM linked"""


def ingest_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """The merged catalogue: best row per id, then per raw name, runtime and
    year; written as a table, with the rows removed by each pass."""
    t = Tables(spark, base)
    folder = job_dir(spark, base, "ingest_catalogue")
    _, merged = K.dedup_cascade(t.catalogue, t.catalogue_files)
    merged.write.mode("overwrite").parquet(f"{folder}/catalogue")
    out = spark.read.parquet(f"{folder}/catalogue")
    ids = t.catalogue.agg(F.count(F.lit(1)).alias("read"), F.countDistinct("movie_id").alias("ids"))
    removed = ids.crossJoin(out.agg(F.count(F.lit(1)).alias("kept"))).select(F.explode(F.array(
        F.struct(F.lit("same id").alias("pass"), (F.col("read") - F.col("ids")).alias("removed")),
        F.struct(F.lit("same name, runtime and year").alias("pass"), (F.col("ids") - F.col("kept")).alias("removed")))).alias("r"))
    removed.select("r.*").write.mode("overwrite").parquet(f"{folder}/report")
    return out


INGEST_CATALOGUE_SQL = f"""
WITH {PRIORITY_CTE},
p1 AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY priority, {CAT_ORDER}) AS rn
  FROM ranked_cat) WHERE rn = 1),
p2 AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_name, runtime, year ORDER BY priority, {CAT_ORDER}) AS rn
  FROM p1) WHERE rn = 1)
SELECT {CAT_COLS}, priority FROM p2"""


def link_key_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per split: titles, titles linked by the exact key, and titles that
    would link if the release year may differ by one.

    The tolerant match stays an equi-join: each title offers its three
    candidate years, and the key winners are unique per key, so the join
    grows the title side at most threefold and never pairs titles with
    whole groups of catalogue rows."""
    t = Tables(spark, base)
    rows = T.with_year(T.labelled_and_hidden(resolved_titles(t), t.hidden_titles)).select(
        "split", "index", "tconst", normalize_key("primaryTitle").alias("name_key"),
        F.col("runtimeMinutes").alias("runtime_min"), "year")
    winners = K.key_winners(t.catalogue, t.catalogue_files).select(
        "name_key", "runtime_min", "year_num", F.lit(1).alias("hit"))
    candidates = rows.select("*", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("shift")).select(
        "*", (F.col("year") + F.col("shift")).alias("year_num"))
    hits = candidates.join(winners, ["name_key", "runtime_min", "year_num"], "left")
    per_title = hits.groupBy("split", "index", "tconst").agg(
        F.max(F.when(F.col("shift") == 0, F.col("hit"))).alias("exact"),
        F.max("hit").alias("near"))
    return per_title.groupBy("split").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("exact").alias("exact_matches"),
        F.count("near").alias("matches_within_one_year"))


LINK_KEY_COVERAGE_SQL = f"""
WITH {RESOLVED_CTE}, {BOTH_CTE}, {PRIORITY_CTE}, {WINNERS_CTE},
keyed AS (SELECT split, "index", tconst, {normalize_key_sql('primaryTitle')} AS name_key,
                 runtimeMinutes AS runtime_min, {YEAR_SQL} AS year FROM both_rows),
flags AS (
  SELECT k.split, k."index", k.tconst,
         EXISTS (SELECT 1 FROM winners w WHERE w.name_key = k.name_key AND w.runtime_min = k.runtime_min
                 AND w.year_num = k.year) AS exact,
         EXISTS (SELECT 1 FROM winners w WHERE w.name_key = k.name_key AND w.runtime_min = k.runtime_min
                 AND w.year_num BETWEEN k.year - 1 AND k.year + 1) AS near
  FROM keyed k)
SELECT split, count(*) AS titles, count(*) FILTER (WHERE exact) AS exact_matches,
       count(*) FILTER (WHERE near) AS matches_within_one_year
FROM flags GROUP BY split"""


#: Minutes by which runtimes may differ at most.
RUNTIME_TOLERANCE = 5


def runtime_key_tolerance(spark: SparkSession, base: str) -> DataFrame:
    """Titles per split that link to the catalogue when runtimes may differ by 0 to 5
    minutes.

    Every distinct title key finds its smallest difference once; it offers each
    runtime within reach to the distinct catalogue keys, which is an equi-join with at
    most one match per offer."""
    t = Tables(spark, base)
    name, key = ["split", "name_key", "runtime", "year"], ["name_key", "runtime_min", "year_num"]
    titles = T.with_year(T.labelled_and_hidden(resolved_titles(t), t.hidden_titles)).groupBy(
        "split", normalize_key("primaryTitle").alias("name_key"), F.col("runtimeMinutes").cast("long").alias("runtime"),
        "year").agg(F.count(F.lit(1)).alias("titles"))
    held = t.catalogue.select(*K.link_key_columns()).dropna().distinct().withColumn("hit", F.lit(1))
    reach = F.sequence(F.lit(-RUNTIME_TOLERANCE), F.lit(RUNTIME_TOLERANCE))
    offers = titles.withColumn("off", F.explode(reach)).withColumns({"runtime_min": F.col("runtime") + F.col("off"), "year_num": F.col("year")})
    least = offers.join(held, key, "left").groupBy(*name).agg(
        F.first("titles").alias("titles"), F.min(F.when(F.col("hit") == 1, F.abs("off"))).alias("least"))
    steps = range(RUNTIME_TOLERANCE + 1)
    counts = least.groupBy("split").agg(F.sum("titles").alias("titles"), *[
        F.sum(F.when(F.col("least") <= k, F.col("titles")).otherwise(0)).alias(f"within_{k}") for k in steps])
    return counts.select("split", "titles", F.explode(F.array(*[
        F.struct(F.lit(k).alias("tolerance"), F.col(f"within_{k}").alias("linked")) for k in steps])).alias("s")).select(
        "split", "s.tolerance", "titles", "s.linked")


RUNTIME_KEY_TOLERANCE_SQL = f"""
WITH {RESOLVED_CTE}, {BOTH_CTE},
keyed AS (SELECT split, {normalize_key_sql('primaryTitle')} AS name_key, runtimeMinutes AS runtime, {YEAR_SQL} AS year FROM both_rows),
cat AS (SELECT DISTINCT {normalize_key_sql('movie_name')} AS name_key, {first_int_sql('runtime')} AS runtime, {first_int_sql('year')} AS year
        FROM catalogue)
SELECT k.split, CAST(s.tolerance AS INTEGER) AS tolerance, count(*) AS titles,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM cat c WHERE c.name_key = k.name_key AND c.year = k.year
                                      AND abs(CAST(c.runtime AS BIGINT) - k.runtime) <= s.tolerance)) AS linked
FROM keyed k, range(0, {RUNTIME_TOLERANCE + 1}) s(tolerance) GROUP BY k.split, s.tolerance"""


def link_accuracy_by_id(spark: SparkSession, base: str) -> DataFrame:
    """The linkage by name, runtime and year, checked per split on titles whose id the
    catalogue also has: how many of its links are right, and how many titles it finds."""
    t = Tables(spark, base)
    known = t.catalogue.select(F.col("movie_id").alias("tconst")).distinct().withColumn("known", F.lit(1))
    rows = linked_titles(t, ["movie_id"]).join(known, "tconst", "left")
    is_known, is_linked = F.col("known").isNotNull(), F.col("matched") == 1
    counts = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("titles"), F.count_if(is_known).alias("known"), F.count_if(is_linked).alias("linked"),
        F.count_if(is_known & is_linked).alias("linked_known"),
        F.count_if(is_linked & (F.col("movie_id") == F.col("tconst"))).alias("same_id"))
    return counts.withColumns({"precision": F.try_divide("same_id", "linked_known"), "recall": F.try_divide("same_id", "known")})


LINK_ACCURACY_BY_ID_SQL = f"""
WITH {RESOLVED_CTE}, {BOTH_CTE}, {PRIORITY_CTE}, {WINNERS_CTE}, {LINK_CTE},
judged AS (SELECT split, matched = 1 AS is_linked, tconst IN (SELECT movie_id FROM catalogue) AS is_known,
                  coalesce(cat_movie_id = tconst, false) AS same FROM linked),
counts AS (SELECT split, count(*) AS titles, count(*) FILTER (WHERE is_known) AS known, count(*) FILTER (WHERE is_linked) AS linked,
                  count(*) FILTER (WHERE is_known AND is_linked) AS linked_known, count(*) FILTER (WHERE same) AS same_id
           FROM judged GROUP BY split)
SELECT *, same_id / nullif(linked_known, 0) AS precision, same_id / nullif(known, 0) AS recall FROM counts"""
