"""Credit edges (movie to person, many-to-many) and the features derived
from them: counts, lists, first credits and target-encoded track records.

The unknown-person token is by far the largest key of the credit tables, so
it is removed before any join or grouping on people. Aggregations all combine
map-side; joins against per-person or per-movie tables are plain equi-joins
that adaptive execution can split when one person is credited very often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.random import stable_uniform
from marquee.functions.text import NULL_TOKEN
from marquee.operators.stats import running_sum_before

ROLES = {"director": ("directing", "director"), "writer": ("writing", "writer")}


def credit_edges(directing: DataFrame, writing: DataFrame) -> DataFrame:
    """One edge table: role, movie, person (as stored) and rec."""
    return (directing.select(F.lit("director").alias("role"), "movie",
                             F.col("director").alias("person"), "rec")
            .unionByName(writing.select(F.lit("writer").alias("role"), "movie",
                                        F.col("writer").alias("person"), "rec")))


def is_known(person: Column | str = "person", token: str = NULL_TOKEN) -> Column:
    p = F.col(person) if isinstance(person, str) else person
    return p.isNotNull() & (p != token)


def known_edges(edges: DataFrame) -> DataFrame:
    """Edges naming a real person (not NULL, not the unknown token)."""
    return edges.where(is_known())


def ingest_credits(edges: DataFrame) -> DataFrame:
    """Unknown people become NULL; ``position`` is the 1-based rank of rec
    within (role, movie).

    The rank is a range-partitioned running count, so a movie with a huge
    number of credits is spread over several tasks rather than one window.
    """
    ones = edges.select("role", "movie", F.when(is_known(), F.col("person")).alias("person"),
                        "rec", F.lit(1).alias("__one"))
    ranked = running_sum_before(ones, ["role", "movie"], "rec", "__one", "__before")
    return ranked.select("role", "movie", "person",
                         (F.col("__before") + 1).cast("int").alias("position"), "rec")


def credit_counts(edges: DataFrame) -> DataFrame:
    """Distinct known directors and writers per movie (movies with at least
    one known edge)."""
    distinct = known_edges(edges).select("role", "movie", "person").distinct()
    return distinct.groupBy("movie").agg(
        F.count_if(F.col("role") == "director").alias("num_directors"),
        F.count_if(F.col("role") == "writer").alias("num_writers"))


def credit_lists(edges: DataFrame) -> DataFrame:
    """Per (role, movie): known people in rec order (repeats kept) and the
    number of edges including unknown people."""
    return edges.groupBy("role", "movie").agg(
        F.array_sort(F.collect_list(F.when(is_known(), F.struct("rec", "person")))).alias("p"),
        F.count(F.lit(1)).alias("edges")).select(
        "role", "movie", F.transform("p", lambda x: x["person"]).alias("persons"), "edges")


def first_credits(edges: DataFrame) -> DataFrame:
    """Per movie: the known director and writer with the smallest rec."""
    k = known_edges(edges)
    return k.groupBy("movie").agg(
        F.min_by(F.when(F.col("role") == "director", F.col("person")),
                 F.when(F.col("role") == "director", F.col("rec"))).alias("first_director"),
        F.min_by(F.when(F.col("role") == "writer", F.col("person")),
                 F.when(F.col("role") == "writer", F.col("rec"))).alias("first_writer"))


def member_label_means(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Per (role, person): labelled edges and the mean label over them.

    ``labels`` has one row per movie: ``movie`` and an integer ``label``
    (NULL labels are ignored). Repeated edges keep their weight.
    """
    lab = labels.where(F.col("label").isNotNull()).select("movie", "label")
    return (known_edges(edges).select("role", "movie", "person")
            .join(lab, "movie", "inner")
            .groupBy("role", "person")
            .agg(F.count(F.lit(1)).alias("labelled_edges"),
                 F.avg(F.col("label").cast("double")).alias("label_mean")))


def edges_with_member_means(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Known edges with their person's label mean attached (NULL when the
    person has no labelled title)."""
    means = member_label_means(edges, labels).select("role", "person", "label_mean")
    return known_edges(edges).join(means, ["role", "person"], "left")


def credit_target_scores(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Per (role, movie): the plain mean of its people's label means, over
    edges (repeats counted again), NULL when none of them has one."""
    return (edges_with_member_means(edges, labels)
            .groupBy("role", "movie").agg(F.avg("label_mean").alias("score")))



def track_records_without_own_title(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Per (role, person, movie) with a label: the person's label mean over all
    labelled edges, and without the edges to this movie (NULL when none is left).

    A title's own edges are one small group, whose sum and count are taken off
    those of the person, so no other title is read again for it."""
    own = (known_edges(edges).select("role", "movie", "person")
           .join(labels.where(F.col("label").isNotNull()).select("movie", "label"), "movie")
           .groupBy("role", "person", "movie").agg(F.first("label").alias("label"), F.count(F.lit(1)).alias("own")))
    whole = own.groupBy("role", "person").agg(F.sum("own").alias("edges"), F.sum(F.col("own") * F.col("label")).alias("positive"))
    return own.join(whole, ["role", "person"]).select(
        "role", "person", "movie", "label", (F.col("positive") / F.col("edges")).alias("label_mean"),
        F.try_divide(F.col("positive") - F.col("own") * F.col("label"), F.col("edges") - F.col("own")).alias("label_mean_without"))


def out_of_fold_scores(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Per movie, ``director_score`` and ``writer_score`` that are safe to learn from.

    ``labels`` has one row per movie with ``label`` and a small number of ``fold``
    values. A person's record for a movie is the label mean over their edges to
    labelled movies of other folds; a movie without a label or a fold gets the
    record over all. Scores are plain means of these records over the movie's edges,
    and NULL where nobody has one.

    Each person has one row with a sum and a count per fold, so edges are joined to
    people once."""
    known = known_edges(edges).select("role", "movie", "person").join(
        labels.where(F.col("label").isNotNull()).select("movie", "label", "fold"), "movie", "left")
    per_fold = known.where(F.col("label").isNotNull()).groupBy("role", "person", "fold").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("positive"))
    people = per_fold.groupBy("role", "person").agg(
        F.sum("n").alias("n"), F.sum("positive").alias("positive"),
        F.map_from_entries(F.collect_list(F.when(F.col("fold").isNotNull(), F.struct("fold", F.struct("n", "positive"))))).alias("folds"))
    own = F.try_element_at("folds", F.col("fold"))
    left = lambda name: F.col(name) - F.coalesce(own[name], F.lit(0))
    scored = known.join(people, ["role", "person"], "left").select(
        "role", "movie", F.try_divide(left("positive"), left("n")).alias("record"))
    return scored.groupBy("movie").agg(*[
        F.avg(F.when(F.col("role") == role, F.col("record"))).alias(f"{role}_score") for role in ("director", "writer")])


def jitter_extremes(score: Column, seed: int, *keys: Column | str,
                    low: float = 0.3, high: float = 0.7) -> Column:
    """Scores of exactly 0 or 1 become a repeatable draw in [low, high)
    keyed by ``keys``; other scores, NULL included, stay."""
    draw = F.lit(low) + F.lit(high - low) * stable_uniform(seed, *keys)
    return F.when(score.isin(0.0, 1.0), draw).otherwise(score)


def movie_credit_features(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Per movie, in one aggregation: raw director and writer scores and
    distinct known director and writer counts."""
    e = edges_with_member_means(edges, labels)
    d, w = F.col("role") == "director", F.col("role") == "writer"
    return e.groupBy("movie").agg(
        F.avg(F.when(d, F.col("label_mean"))).alias("director_raw"),
        F.avg(F.when(w, F.col("label_mean"))).alias("writer_raw"),
        F.count_distinct(F.when(d, F.col("person"))).alias("num_directors"),
        F.count_distinct(F.when(w, F.col("person"))).alias("num_writers"))


def role_score_means(scores: DataFrame) -> DataFrame:
    """One row: the mean movie score per role, the fallback for gaps."""
    return scores.agg(
        F.avg(F.when(F.col("role") == "director", F.col("score"))).alias("director_fallback"),
        F.avg(F.when(F.col("role") == "writer", F.col("score"))).alias("writer_fallback"))
