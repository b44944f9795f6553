"""Credit jobs: counts, lists, first credits, track records and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.random import stable_uniform
from marquee.operators import credits as C, impute
from marquee.operators.joins import semi_join
from marquee.plans.sql import (BOTH_CTE, FILLS_CTE, KNOWN_EDGES_CTE, MEANS_CTE, RESOLVED_CTE,
                                YEAR_SQL)
from marquee.plans.titles import cleaned_rows, resolved_titles
from marquee.session import job_dir
from marquee.sources.tables import Tables

#: Seed of the draws that replace extreme credit scores.
JITTER_SEED = 42


def edges_of(t: Tables) -> DataFrame:
    return C.credit_edges(t.directing, t.writing)


def title_labels(t: Tables) -> DataFrame:
    """(movie, label as 1/0/NULL) for resolved training titles."""
    return resolved_titles(t).select(F.col("tconst").alias("movie"), F.col("label").cast("int").alias("label"))


def title_keys(t: Tables) -> DataFrame:
    """Distinct tconsts of both title tables."""
    return t.titles.select("tconst").unionByName(t.hidden_titles.select("tconst")).distinct()


def credit_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct known directors and writers of every title (0 without)."""
    t = Tables(spark, base)
    counts = C.credit_counts(edges_of(t)).withColumnRenamed("movie", "tconst")
    return title_keys(t).join(counts, "tconst", "left").select(
        "tconst", F.coalesce("num_directors", F.lit(0)).cast("long").alias("num_directors"),
        F.coalesce("num_writers", F.lit(0)).cast("long").alias("num_writers"))


CREDIT_COUNTS_SQL = f"""
WITH {KNOWN_EDGES_CTE},
keys AS (SELECT tconst FROM titles UNION SELECT tconst FROM hidden_titles)
SELECT k.tconst,
  (SELECT count(DISTINCT person) FROM known e WHERE e.role = 'director' AND e.movie = k.tconst) AS num_directors,
  (SELECT count(DISTINCT person) FROM known e WHERE e.role = 'writer' AND e.movie = k.tconst) AS num_writers
FROM keys k"""


def credit_lists(spark: SparkSession, base: str) -> DataFrame:
    """Each movie's known people per role in credit order."""
    return C.credit_lists(edges_of(Tables(spark, base)))


CREDIT_LISTS_SQL = f"""
WITH {KNOWN_EDGES_CTE}
SELECT role, movie,
       coalesce(list(person ORDER BY rec) FILTER (WHERE person IS NOT NULL AND person <> '\\N'),
                []) AS persons,
       count(*) AS edges
FROM edges GROUP BY role, movie"""


def first_credits(spark: SparkSession, base: str) -> DataFrame:
    """First credited known director and writer of every title."""
    t = Tables(spark, base)
    first = C.first_credits(edges_of(t)).withColumnRenamed("movie", "tconst")
    return title_keys(t).join(first, "tconst", "left").select(
        "tconst", "first_director", "first_writer")


FIRST_CREDITS_SQL = f"""
WITH {KNOWN_EDGES_CTE},
keys AS (SELECT tconst FROM titles UNION SELECT tconst FROM hidden_titles)
SELECT k.tconst,
  (SELECT arg_min(person, rec) FROM known e WHERE e.role = 'director' AND e.movie = k.tconst) AS first_director,
  (SELECT arg_min(person, rec) FROM known e WHERE e.role = 'writer' AND e.movie = k.tconst) AS first_writer
FROM keys k"""


def member_label_means(spark: SparkSession, base: str) -> DataFrame:
    """Every known person's share of highly rated credited titles."""
    t = Tables(spark, base)
    return C.member_label_means(edges_of(t), title_labels(t))


MEMBER_LABEL_MEANS_SQL = f"""
WITH {RESOLVED_CTE}, {KNOWN_EDGES_CTE}, {MEANS_CTE}
SELECT role, person, labelled_edges, label_mean FROM means"""


def credit_target_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each credited movie's mean track record per role."""
    t = Tables(spark, base)
    return C.credit_target_scores(edges_of(t), title_labels(t))


CREDIT_TARGET_SCORES_SQL = f"""
WITH {RESOLVED_CTE}, {KNOWN_EDGES_CTE}, {MEANS_CTE}
SELECT role, movie, score FROM scores"""


def movie_features(t: Tables) -> DataFrame:
    """Per-movie raw scores and counts, materialized once per job: both the
    per-role fallback mean and the per-title join read it."""
    if "_movie_features" not in t.__dict__:
        t.__dict__["_movie_features"] = C.movie_credit_features(
            edges_of(t), title_labels(t)).checkpoint(eager=True)
    return t.__dict__["_movie_features"]


def scores_with_fallback(t: Tables, jitter: bool) -> DataFrame:
    """(tconst, director_score, writer_score) for every title key; gaps take
    the role's mean movie score, and with ``jitter`` a title's own score of
    exactly 0 or 1 is replaced by its repeatable draw."""
    per_movie = movie_features(t)
    d_fb, w_fb = per_movie.agg(F.avg("director_raw"), F.avg("writer_raw")).first()
    joined = (title_keys(t).join(per_movie.withColumnRenamed("movie", "tconst"), "tconst", "left")
              .withColumns({"d_fb": F.lit(d_fb).cast("double"), "w_fb": F.lit(w_fb).cast("double")}))

    def own(raw: str, role: str):
        c = F.col(raw)
        return C.jitter_extremes(c, JITTER_SEED, F.lit(role), F.col("tconst")) if jitter else c

    return joined.select(
        "tconst",
        F.coalesce(own("director_raw", "director"), F.col("d_fb")).alias("director_score"),
        F.coalesce(own("writer_raw", "writer"), F.col("w_fb")).alias("writer_score"),
        F.coalesce("num_directors", F.lit(0)).cast("long").alias("num_directors"),
        F.coalesce("num_writers", F.lit(0)).cast("long").alias("num_writers"))


def credit_scores_with_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Director and writer scores for every title, gaps filled per role."""
    return scores_with_fallback(Tables(spark, base), jitter=False).select(
        "tconst", "director_score", "writer_score")


CREDIT_SCORES_WITH_FALLBACK_SQL = f"""
WITH {RESOLVED_CTE}, {KNOWN_EDGES_CTE}, {MEANS_CTE},
keys AS (SELECT tconst FROM titles UNION SELECT tconst FROM hidden_titles),
fb AS (SELECT avg(score) FILTER (WHERE role = 'director') AS d,
              avg(score) FILTER (WHERE role = 'writer') AS w FROM scores)
SELECT k.tconst, coalesce(d.score, fb.d) AS director_score, coalesce(w.score, fb.w) AS writer_score
FROM keys k CROSS JOIN fb
LEFT JOIN scores d ON d.role = 'director' AND d.movie = k.tconst
LEFT JOIN scores w ON w.role = 'writer' AND w.movie = k.tconst"""


def jittered_credit_scores(spark: SparkSession, base: str) -> DataFrame:
    """Movie scores with exact 0 and 1 replaced by repeatable draws."""
    t = Tables(spark, base)
    scores = C.credit_target_scores(edges_of(t), title_labels(t))
    return scores.select(
        "role", "movie", F.col("score").alias("raw_score"),
        C.jitter_extremes(F.col("score"), JITTER_SEED, "role", "movie").alias("score"))


def director_track_record(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned title attributes with the directors' score and count."""
    t = Tables(spark, base)
    rows, fills = cleaned_rows(spark, base)
    clean = impute.apply_title_fills(rows, fills)
    scores = scores_with_fallback(t, jitter=False)
    return clean.join(scores, "tconst", "left").select(
        "split", "index", "tconst", "year", "runtimeMinutes", "numVotes", "director_score",
        "num_directors", F.col("label").cast("int").alias("label"))


DIRECTOR_TRACK_RECORD_SQL = f"""
WITH {RESOLVED_CTE}, {FILLS_CTE}, {BOTH_CTE}, {KNOWN_EDGES_CTE}, {MEANS_CTE},
fb AS (SELECT avg(score) AS d FROM scores WHERE role = 'director')
SELECT b.split, b."index", b.tconst, coalesce({YEAR_SQL}, fills.y) AS year,
       coalesce(b.runtimeMinutes, fills.r) AS runtimeMinutes, coalesce(b.numVotes, fills.v) AS numVotes,
       coalesce(s.score, fb.d) AS director_score,
       (SELECT count(DISTINCT person) FROM known e WHERE e.role = 'director' AND e.movie = b.tconst)
         AS num_directors,
       CAST(b.label AS INTEGER) AS label
FROM both_rows b CROSS JOIN fills CROSS JOIN fb
LEFT JOIN scores s ON s.role = 'director' AND s.movie = b.tconst"""


def credited_titles_semi(spark: SparkSession, base: str) -> DataFrame:
    """Credit edges whose movie is a training title, each edge once."""
    t = Tables(spark, base)
    return semi_join(edges_of(t), t.titles, "movie", "tconst").select("role", "movie", "person", "rec")


CREDITED_TITLES_SEMI_SQL = f"""
WITH {KNOWN_EDGES_CTE}
SELECT role, movie, person, rec FROM edges
WHERE movie IN (SELECT tconst FROM titles)"""


def attach_member_score(spark: SparkSession, base: str) -> DataFrame:
    """Every known directing edge with its director's track record."""
    t = Tables(spark, base)
    edges = t.directing.select(F.lit("director").alias("role"), "movie",
                               F.col("director").alias("person"), "rec")
    return C.edges_with_member_means(edges, title_labels(t)).select(
        "movie", F.col("person").alias("director"), "rec", "label_mean")


ATTACH_MEMBER_SCORE_SQL = f"""
WITH {RESOLVED_CTE}, {KNOWN_EDGES_CTE}, {MEANS_CTE}
SELECT k.movie, k.person AS director, k.rec, m.label_mean
FROM known k LEFT JOIN means m ON m.role = k.role AND m.person = k.person
WHERE k.role = 'director'"""


def title_credit_inner(spark: SparkSession, base: str) -> DataFrame:
    """Resolved titles having both directing and writing rows, with counts."""
    t = Tables(spark, base)
    edges = edges_of(t)
    per_movie = edges.groupBy("movie").agg(
        F.count_if(F.col("role") == "director").alias("d_edges"),
        F.count_if(F.col("role") == "writer").alias("w_edges"))
    both = per_movie.where((F.col("d_edges") > 0) & (F.col("w_edges") > 0)).select("movie")
    counts = C.credit_counts(edges)
    resolved = resolved_titles(t).select("tconst", "label")
    return (resolved.join(both.withColumnRenamed("movie", "tconst"), "tconst", "inner")
            .join(counts.withColumnRenamed("movie", "tconst"), "tconst", "left")
            .select("tconst", "label",
                    F.coalesce("num_directors", F.lit(0)).cast("long").alias("num_directors"),
                    F.coalesce("num_writers", F.lit(0)).cast("long").alias("num_writers")))


TITLE_CREDIT_INNER_SQL = f"""
WITH {RESOLVED_CTE}, {KNOWN_EDGES_CTE}
SELECT r.tconst, r.label,
  (SELECT count(DISTINCT person) FROM known e WHERE e.role = 'director' AND e.movie = r.tconst) AS num_directors,
  (SELECT count(DISTINCT person) FROM known e WHERE e.role = 'writer' AND e.movie = r.tconst) AS num_writers
FROM resolved r
WHERE r.tconst IN (SELECT movie FROM directing) AND r.tconst IN (SELECT movie FROM writing)"""


def title_director_rows(spark: SparkSession, base: str) -> DataFrame:
    """Resolved titles left-joined with their directing rows."""
    t = Tables(spark, base)
    resolved = resolved_titles(t).select("tconst", "label")
    d = t.directing.select(F.col("movie").alias("tconst"), "director", "rec")
    return resolved.join(d, "tconst", "left").select("tconst", "label", "director", "rec")


TITLE_DIRECTOR_ROWS_SQL = f"""
WITH {RESOLVED_CTE}
SELECT r.tconst, r.label, d.director, d.rec
FROM resolved r LEFT JOIN directing d ON d.movie = r.tconst"""


def credit_edge_counts_outer(spark: SparkSession, base: str) -> DataFrame:
    """Per-movie edge counts of both credit tables, full-outer-joined."""
    t = Tables(spark, base)
    d = t.directing.groupBy("movie").agg(F.count(F.lit(1)).alias("director_edges"))
    w = t.writing.groupBy("movie").agg(F.count(F.lit(1)).alias("writer_edges"))
    return d.join(w, "movie", "full").select("movie", "director_edges", "writer_edges")


CREDIT_EDGE_COUNTS_OUTER_SQL = """
WITH d AS (SELECT movie, count(*) AS director_edges FROM directing GROUP BY movie),
w AS (SELECT movie, count(*) AS writer_edges FROM writing GROUP BY movie)
SELECT coalesce(d.movie, w.movie) AS movie, d.director_edges, w.writer_edges
FROM d FULL OUTER JOIN w ON d.movie = w.movie"""


def ingest_credits(spark: SparkSession, base: str) -> DataFrame:
    """One edge table with role, NULL for unknown people and credit position,
    written as a table, with the count of unknown-person edges per role."""
    folder = job_dir(spark, base, "ingest_credits")
    C.ingest_credits(edges_of(Tables(spark, base))).write.mode("overwrite").parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    edges.groupBy("role").agg(F.count(F.lit(1)).alias("edges"),
                              F.count_if(F.col("person").isNull()).alias("unknown_person_edges")).write.mode(
        "overwrite").parquet(f"{folder}/report")
    return edges


INGEST_CREDITS_SQL = f"""
WITH {KNOWN_EDGES_CTE}
SELECT role, movie, CASE WHEN person = '\\N' THEN NULL ELSE person END AS person,
       CAST(row_number() OVER (PARTITION BY role, movie ORDER BY rec) AS INTEGER) AS position, rec
FROM edges"""


def person_track_record_stability(spark: SparkSession, base: str) -> DataFrame:
    """Every person's label mean with and without each of their labelled titles: how
    much a title's own label leaks into the scores it gets."""
    t = Tables(spark, base)
    return C.track_records_without_own_title(edges_of(t), title_labels(t))


PERSON_TRACK_RECORD_STABILITY_SQL = f"""
WITH {RESOLVED_CTE}, {KNOWN_EDGES_CTE},
own AS (SELECT k.role, k.person, k.movie, CAST(any_value(r.label) AS INTEGER) AS label, count(*) AS n
        FROM known k JOIN resolved r ON k.movie = r.tconst WHERE r.label IS NOT NULL GROUP BY ALL)
SELECT o.role, o.person, o.movie, o.label, sum(a.n * a.label) / sum(a.n) AS label_mean,
       sum(a.n * a.label) FILTER (WHERE a.movie <> o.movie) / sum(a.n) FILTER (WHERE a.movie <> o.movie) AS label_mean_without
FROM own o JOIN own a ON a.role = o.role AND a.person = o.person GROUP BY o.role, o.person, o.movie, o.label"""


#: Folds whose labels a title's own scores leave out.
SCORE_FOLDS = 10


def out_of_fold_credit_scores(spark: SparkSession, base: str) -> DataFrame:
    """Director and writer scores of every title from the labels of other folds. The
    fold follows from the title's index."""
    t = Tables(spark, base)
    fold = F.when(F.col("label").isNotNull(), F.pmod("index", F.lit(SCORE_FOLDS))).cast("int").alias("fold")
    labels = resolved_titles(t).select(F.col("tconst").alias("movie"), F.col("label").cast("int").alias("label"), fold)
    scores = C.out_of_fold_scores(edges_of(t), labels)
    return title_keys(t).join(labels.withColumnRenamed("movie", "tconst").drop("label"), "tconst", "left").join(
        scores.withColumnRenamed("movie", "tconst"), "tconst", "left").select("tconst", "fold", "director_score", "writer_score")


OUT_OF_FOLD_CREDIT_SCORES_SQL = f"""
WITH {RESOLVED_CTE}, {KNOWN_EDGES_CTE},
keys AS (SELECT tconst FROM titles UNION SELECT tconst FROM hidden_titles),
folded AS (SELECT tconst, CAST("index" % {SCORE_FOLDS} AS INTEGER) AS fold, CAST(label AS INTEGER) AS label
           FROM resolved WHERE label IS NOT NULL),
per_fold AS (SELECT k.role, k.person, f.fold, count(*) AS n, sum(f.label) AS s
             FROM known k JOIN folded f ON k.movie = f.tconst GROUP BY ALL),
records AS (SELECT k.role, k.movie, k.rec, sum(p.s) / sum(p.n) AS record
            FROM known k LEFT JOIN folded f ON k.movie = f.tconst
            JOIN per_fold p ON p.role = k.role AND p.person = k.person AND p.fold IS DISTINCT FROM f.fold
            GROUP BY k.role, k.movie, k.person, k.rec)
SELECT keys.tconst, f.fold, avg(r.record) FILTER (WHERE r.role = 'director') AS director_score,
       avg(r.record) FILTER (WHERE r.role = 'writer') AS writer_score
FROM keys LEFT JOIN folded f ON f.tconst = keys.tconst LEFT JOIN records r ON r.movie = keys.tconst
GROUP BY keys.tconst, f.fold"""


def fair_scores(t: Tables, labels: DataFrame) -> DataFrame:
    """Credit scores and counts of every title for a model fitted on the (movie,
    label) rows of ``labels``: no title's scores depend on its own label.

    Those rows are dealt to folds by a seeded draw, and a title's scores leave out its
    fold. Where nobody has a record, the score is the share of highly rated titles
    in the other folds."""
    fold = F.floor(stable_uniform(JITTER_SEED, "movie") * SCORE_FOLDS).cast("int").alias("fold")
    labels = labels.select("movie", "label", fold)
    counts = labels.groupBy("fold").agg(F.count(F.lit(1)), F.sum("label")).collect()
    rows, positive = sum(n for _, n, _ in counts), sum(p for _, _, p in counts)
    shares = {f: (positive - p) / (rows - n) for f, n, p in counts if n < rows}
    share = F.lit(positive / rows if rows else 0.5)
    for f, value in shares.items():
        share = F.when(F.col("fold") == f, value).otherwise(share)
    edges = edges_of(t)
    scores = C.out_of_fold_scores(edges, labels).join(C.credit_counts(edges), "movie", "left")
    return title_keys(t).join(labels.select(F.col("movie").alias("tconst"), "fold"), "tconst", "left").join(
        scores.withColumnRenamed("movie", "tconst"), "tconst", "left").select(
        "tconst", *[F.coalesce(c, share).alias(c) for c in ("director_score", "writer_score")],
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("num_directors", "num_writers")])
