"""Feature tables for the classifiers and their building jobs.

The flagship table joins four per-title inputs - cleaned title numbers, the
linked catalogue row, credit counts and credit scores - each already reduced
to one row per title before joining, so no join fans out.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.flags import (certificate_flag_names, certificate_flags, genre_flag_names,
                                     genre_flags)
from marquee.functions.text import count_items, repaired_year
from marquee.models.training import holdout_part
from marquee.operators import catalogue as K, credits as C, impute, titles as T
from marquee.plans.credits import JITTER_SEED, edges_of, fair_scores, scores_with_fallback
from marquee.plans.sql import (BOTH_CTE, FILLS_CTE, KNOWN_EDGES_CTE, LINK_CTE, MEANS_CTE, PRIORITY_CTE, RESOLVED_CTE,
                                WINNERS_CTE, YEAR_SQL, certificate_flags_sql, genre_flags_sql)
from marquee.plans.titles import resolved_titles, training_fills
from marquee.sources.tables import Tables

KEY_COLUMNS = ["split", "index", "tconst", "label"]
CATALOGUE_KEEP = ["star", "gross", "genre", "certificate"]


def _linked_rows(t: Tables) -> tuple[DataFrame, impute.TitleFills]:
    """Resolved training and hidden titles linked to the catalogue before
    imputation, and the training fills."""
    resolved = resolved_titles(t)
    fills = training_fills(resolved)
    rows = T.with_year(T.labelled_and_hidden(resolved, t.hidden_titles))
    winners = K.key_winners(t.catalogue, t.catalogue_files, CATALOGUE_KEEP)
    return K.link_titles(rows, winners, CATALOGUE_KEEP), fills


class FlagshipInputs:
    """What the flagship features need besides the title rows themselves:
    training fills, catalogue key winners and per-title credit scores. Built
    once from the tables, then applied to any frame of title rows - a batch
    or a stream. Fills and scores are those of all training titles, unless
    given."""

    def __init__(self, t: Tables, fills: impute.TitleFills | None = None, scores: DataFrame | None = None):
        self.fills = fills or training_fills(resolved_titles(t))
        self.winners = K.key_winners(t.catalogue, t.catalogue_files, CATALOGUE_KEEP)
        self.scores = scores_with_fallback(t, jitter=True) if scores is None else scores

    def materialized(self) -> "FlagshipInputs":
        """Checkpoints the side tables, for callers that join them many
        times: a stream joins its static side again in every micro-batch."""
        self.winners = self.winners.checkpoint(eager=True)
        self.scores = self.scores.checkpoint(eager=True)
        return self

    def features_for(self, rows: DataFrame, features: list[str] | None = None) -> DataFrame:
        """Rows with split, index, tconst, label and the title columns -> key
        columns plus ``features``, by default the 31 of the flagship table and the
        match flag."""
        linked = K.link_titles(T.with_year(rows), self.winners, CATALOGUE_KEEP)
        clean = impute.apply_title_fills(linked, self.fills)
        m = F.col("matched") == 1

        def when_matched(c, name):
            return F.when(m, F.coalesce(c, F.lit(0))).otherwise(F.lit(0)).alias(name)

        cat = [when_matched(count_items("star"), "cast_size"),
               when_matched(F.col("gross"), "gross").cast("double").alias("gross"), F.col("matched")]
        genre = [F.when(m, c).otherwise(F.lit(0)).alias(n)
                 for c, n in zip(genre_flags("genre"), genre_flag_names())]
        cert = [F.when(m, c).otherwise(F.lit(0)).alias(n)
                for c, n in zip(certificate_flags("certificate"), certificate_flag_names())]
        return (clean.select("split", "index", "tconst", F.col("label").cast("int").alias("label"),
                             "year", "runtimeMinutes", "numVotes", _has_original_title(), *cat, *genre, *cert)
                .join(self.scores, "tconst", "left")
                .select(*KEY_COLUMNS, *(features or flagship_feature_columns())))


def _has_original_title() -> Column:
    return F.col("originalTitle").isNotNull().cast("int").alias("has_original_title")


def build_feature_table(t: Tables) -> DataFrame:
    """The flagship table: 31 numeric features, the match flag and the label
    for every resolved training title with a year and every hidden title."""
    rows = T.labelled_and_hidden(resolved_titles(t), t.hidden_titles)
    return FlagshipInputs(t).features_for(rows.where((F.col("split") != "train") | repaired_year().isNotNull()))


def feature_table(spark: SparkSession, base: str) -> DataFrame:
    """Flagship feature table for all training and hidden titles."""
    return build_feature_table(Tables(spark, base))


def _drawn_sql(score: str, role: str) -> str:
    """A score of exactly 0 or 1 as the repeatable draw that replaces it."""
    draw = f"CAST('0x' || substr(md5('{JITTER_SEED}:{role}:' || l.tconst), 1, 8) AS BIGINT) / 4294967296.0"
    return f"CASE WHEN {score} IN (0, 1) THEN 0.3 + 0.4 * ({draw}) ELSE {score} END"


_MATCHED_YEAR = YEAR_SQL.replace("startYear", "l.startYear").replace("endYear", "l.endYear")

FEATURE_TABLE_SQL = f"""
WITH {RESOLVED_CTE}, {FILLS_CTE}, {BOTH_CTE}, {PRIORITY_CTE}, {WINNERS_CTE}, {LINK_CTE}, {KNOWN_EDGES_CTE}, {MEANS_CTE},
fb AS (SELECT avg(score) FILTER (WHERE role = 'director') AS d, avg(score) FILTER (WHERE role = 'writer') AS w FROM scores),
people AS (SELECT movie, count(DISTINCT person) FILTER (WHERE role = 'director') AS d,
                  count(DISTINCT person) FILTER (WHERE role = 'writer') AS w FROM known GROUP BY movie)
SELECT l.split, l."index", l.tconst, CAST(l.label AS INTEGER) AS label, coalesce({_MATCHED_YEAR}, fills.y) AS year,
       coalesce(l.runtimeMinutes, fills.r) AS runtimeMinutes, coalesce(l.numVotes, fills.v) AS numVotes,
       coalesce(CAST(length(l.cat_star) - length(replace(l.cat_star, ',', '')) + 1 AS INTEGER), 0) AS cast_size,
       coalesce(l.cat_gross, 0) AS gross, l.matched, {genre_flags_sql("l.cat_genre")},
       {certificate_flags_sql("CASE WHEN l.matched = 1 THEN coalesce(l.cat_certificate, 'Not Rated') ELSE '' END")},
       coalesce({_drawn_sql("d.score", "director")}, fb.d) AS director_score,
       coalesce({_drawn_sql("w.score", "writer")}, fb.w) AS writer_score,
       coalesce(people.d, 0) AS num_directors, coalesce(people.w, 0) AS num_writers
FROM linked l CROSS JOIN fills CROSS JOIN fb
LEFT JOIN scores d ON d.role = 'director' AND d.movie = l.tconst
LEFT JOIN scores w ON w.role = 'writer' AND w.movie = l.tconst
LEFT JOIN people ON people.movie = l.tconst
WHERE l.split <> 'train' OR {_MATCHED_YEAR} IS NOT NULL"""


def flagship_feature_columns() -> list[str]:
    return (["year", "runtimeMinutes", "numVotes", "cast_size", "gross", "matched"]
            + genre_flag_names() + certificate_flag_names()
            + ["director_score", "writer_score", "num_directors", "num_writers"])


def build_count_feature_table(t: Tables) -> DataFrame:
    """Label-free features: title numbers, original-title flag, credit
    counts, match flag and linked genre flags."""
    linked, fills = _linked_rows(t)
    clean = impute.apply_title_fills(linked, fills)
    m = F.col("matched") == 1
    genre = [F.when(m, c).otherwise(F.lit(0)).alias(n)
             for c, n in zip(genre_flags("genre"), genre_flag_names())]
    counts = C.credit_counts(edges_of(t)).withColumnRenamed("movie", "tconst")
    return (clean.select("split", "index", "tconst", F.col("label").cast("int").alias("label"),
                         "year", "runtimeMinutes", "numVotes",
                         _has_original_title(), "matched", *genre)
            .join(counts, "tconst", "left")
            .select("split", "index", "tconst", "label", "year", "runtimeMinutes", "numVotes",
                    "has_original_title", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("num_directors", "num_writers")],
                    "matched", *genre_flag_names()))


COUNT_FEATURES = (["year", "runtimeMinutes", "numVotes", "has_original_title", "num_directors",
                   "num_writers", "matched"] + genre_flag_names())


def count_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """Feature table that never uses labels."""
    return build_count_feature_table(Tables(spark, base))


COUNT_FEATURE_TABLE_SQL = f"""
WITH {RESOLVED_CTE}, {FILLS_CTE}, {BOTH_CTE}, {PRIORITY_CTE}, {WINNERS_CTE}, {LINK_CTE}, {KNOWN_EDGES_CTE}
SELECT l.split, l."index", l.tconst, CAST(l.label AS INTEGER) AS label,
       coalesce({YEAR_SQL.replace('startYear', 'l.startYear').replace('endYear', 'l.endYear')}, fills.y) AS year,
       coalesce(l.runtimeMinutes, fills.r) AS runtimeMinutes, coalesce(l.numVotes, fills.v) AS numVotes,
       CAST(l.originalTitle IS NOT NULL AS INTEGER) AS has_original_title,
       (SELECT count(DISTINCT person) FROM known e WHERE e.role = 'director' AND e.movie = l.tconst) AS num_directors,
       (SELECT count(DISTINCT person) FROM known e WHERE e.role = 'writer' AND e.movie = l.tconst) AS num_writers,
       l.matched,
       {genre_flags_sql("CASE WHEN l.matched = 1 THEN l.cat_genre END")}
FROM linked l, fills"""


def categorical_slots(spark: SparkSession, base: str) -> DataFrame:
    """Which label-free feature slots have at most four distinct values."""
    train = build_count_feature_table(Tables(spark, base)).where(F.col("split") == "train")
    counts = train.agg(*[F.count_distinct(c).alias(c) for c in COUNT_FEATURES]).first().asDict()
    rows = [(i, c, counts[c], counts[c] <= 4) for i, c in enumerate(COUNT_FEATURES)]
    return spark.createDataFrame(rows, "slot int, feature string, distinct_values bigint, categorical boolean")


def _slots_sql() -> str:
    parts = [f"SELECT {i} AS slot, '{c}' AS feature, count(DISTINCT \"{c}\") AS distinct_values, "
             f"count(DISTINCT \"{c}\") <= 4 AS categorical FROM cft WHERE split = 'train'"
             for i, c in enumerate(COUNT_FEATURES)]
    body = COUNT_FEATURE_TABLE_SQL.strip()
    with_part, select_part = body.split("\nSELECT ", 1)
    return (f"{with_part},\ncft AS (SELECT {select_part})\n" + "\nUNION ALL\n".join(parts))


CATEGORICAL_SLOTS_SQL = _slots_sql()


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    """Each hidden title's cleaned year, runtime and votes as one vector."""
    t = Tables(spark, base)
    fills = training_fills(resolved_titles(t))
    hidden = impute.apply_title_fills(T.with_year(t.hidden_titles), fills)
    vec = VectorAssembler(inputCols=["year", "runtimeMinutes", "numVotes"], outputCol="v",
                          handleInvalid="error").transform(hidden)
    return vec.select("index", vector_to_array("v").alias("features"))


ASSEMBLE_FEATURES_SQL = f"""
WITH {RESOLVED_CTE}, {FILLS_CTE}
SELECT "index", [CAST(coalesce({YEAR_SQL}, fills.y) AS DOUBLE), CAST(coalesce(runtimeMinutes, fills.r) AS DOUBLE),
                 coalesce(numVotes, fills.v)] AS features
FROM hidden_titles, fills"""


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Every labelled resolved title assigned to the train or holdout part."""
    resolved = resolved_titles(Tables(spark, base)).where(F.col("label").isNotNull())
    return resolved.select("tconst", holdout_part().alias("part"))


def labelled_features(t: Tables, features: list[str]) -> DataFrame:
    """All labelled training titles, as ``split`` 'train' or 'holdout', with features
    that are fair to judge a model by.

    Fill values and credit scores come from the 'train' part alone, and a title's
    scores there leave out the labels of its own fold."""
    rows = resolved_titles(t).where(F.col("label").isNotNull()).withColumn("split", holdout_part())
    learned = rows.where(F.col("split") == "train")
    scores = fair_scores(t, learned.select(F.col("tconst").alias("movie"), F.col("label").cast("int").alias("label")))
    return FlagshipInputs(t, training_fills(learned), scores).features_for(rows, features)
