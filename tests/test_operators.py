"""Operators on small hand-built tables with known answers."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators import catalogue as K, credits as C, impute, stats as S, titles as T
from marquee.operators.stats import running_sum_before
from marquee.sources.tables import SCHEMAS


def ints(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} int")


def test_impute_mean_truncates_integers(spark):
    out = impute.impute_mean(ints(spark, [1, 2, None]), ["x"])
    assert sorted(r[0] for r in out.collect()) == [1, 1, 2]


def test_exact_median_and_fill(spark):
    df = ints(spark, [1, 2, 3, 10, None])
    assert S.exact_median(df, "x") == 2.5
    assert sorted(r[0] for r in impute.impute_exact_median(df, ["x"]).collect()) == [1, 2, 2, 3, 10]


def test_exact_median_of_all_null_column_stays_null(spark):
    df = ints(spark, [None, None])
    assert S.exact_medians(df, ["x"]) == {"x": (0, None)}
    assert [r[0] for r in impute.impute_exact_median(df, ["x"]).collect()] == [None, None]


@pytest.mark.parametrize("n", [5001, 5000])
def test_exact_median_of_many_values(spark, n):
    values = [(i * 7919) % 1013 for i in range(n)]
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(5)
    assert S.exact_median(df, "x") == statistics.median(values)


def test_fills_learned_from_training_only(spark):
    train = spark.createDataFrame([(10.0, 2000, 90), (20.0, 2002, 100)],
                                  "numVotes double, year int, runtimeMinutes int")
    fills = impute.fit_title_fills(train)
    hidden = spark.createDataFrame([(100.0, None, None), (None, 1990, 80)],
                                   "numVotes double, year int, runtimeMinutes int")
    got = impute.apply_title_fills(hidden, fills).orderBy("numVotes").collect()
    assert [tuple(r) for r in got] == [(15.0, 1990, 80), (100.0, 2001, 95)]


def test_outlier_filter_example(spark):
    out = impute.outlier_filter(ints(spark, [98, 99, 100, 101, 900, None]), "x", 2.0)
    assert sorted(r[0] for r in out.collect()) == [98, 99, 100, 101]


def credit_example(spark):
    labels = spark.createDataFrame([("m1", 1), ("m2", 0), ("m3", 1)], "movie string, label int")
    edges = spark.createDataFrame(
        [("director", "m1", "d1", 1), ("director", "m2", "d1", 2), ("director", "m4", "d1", 3),
         ("director", "m1", "d2", 4), ("director", "m3", "d2", 5), ("director", "m5", "d3", 6),
         ("director", "m5", "\\N", 7)],
        "role string, movie string, person string, rec long")
    return edges, labels


def test_credit_target_scores_example(spark):
    edges, labels = credit_example(spark)
    got = dict((r.movie, r.score) for r in C.credit_target_scores(edges, labels).collect())
    assert got == {"m1": 0.75, "m2": 0.5, "m3": 1.0, "m4": 0.5, "m5": None}


def test_fallback_is_mean_movie_score(spark):
    edges, labels = credit_example(spark)
    per = C.movie_credit_features(edges, labels)
    assert per.agg(F.avg("director_raw")).first()[0] == pytest.approx(0.6875)


def test_jitter_only_extremes_and_repeatable(spark):
    edges, labels = credit_example(spark)
    scores = C.credit_target_scores(edges, labels)
    j = scores.select("movie", "score", C.jitter_extremes(F.col("score"), 42, "role", "movie").alias("j"))
    a = {r.movie: (r.score, r.j) for r in j.collect()}
    b = {r.movie: r.j for r in j.repartition(3).collect()}
    for m, (s, v) in a.items():
        if s in (0.0, 1.0):
            assert 0.3 <= v < 0.7 and v == b[m]
        else:
            assert v == s


def test_credit_results_ignore_partitioning(spark):
    edges, labels = credit_example(spark)
    a = sorted(map(tuple, C.credit_target_scores(edges, labels).collect()), key=str)
    b = sorted(map(tuple, C.credit_target_scores(edges.repartition(5), labels.repartition(2)).collect()),
               key=str)
    assert a == b


def test_resolve_titles_prefers_most_votes_then_index(spark):
    rows = [(5, "tt1", "A", None, "2000", "\\N", 90, 10.0, True),
            (9, "tt1", "A", None, "2000", "\\N", 90, 50.0, False),
            (9, "tt1", "A", None, "2000", "\\N", 90, 50.0, False),
            (3, "tt2", "B", None, "2001", "\\N", 80, None, True),
            (4, "tt2", "B", None, "2001", "\\N", 80, 1.0, None),
            (2, "tt3", "C", None, "2001", "\\N", 80, 7.0, True),
            (1, "tt3", "C", None, "2001", "\\N", 80, 7.0, False)]
    df = spark.createDataFrame(rows, "index long, tconst string, primaryTitle string, originalTitle string, "
                                     "startYear string, endYear string, runtimeMinutes int, numVotes double, "
                                     "label boolean")
    got = {r["tconst"]: r["index"] for r in T.resolve_titles(df).collect()}
    assert got == {"tt1": 9, "tt2": 4, "tt3": 1}


def test_link_prefers_higher_priority_catalogue_row(spark):
    cat = spark.createDataFrame(
        [("c2", "Été", "2004", None, "100 min", None, None, None, None, None, "a,b", None, None, 2.0, "war.csv"),
         ("c1", "ETE", "2004", None, "100 min", None, None, None, None, None, "a", None, None, 1.0, "action.csv")],
        "movie_id string, movie_name string, year string, certificate string, runtime string, genre string, "
        "rating double, description string, director string, director_id string, star string, star_id string, "
        "votes string, gross double, source_file string")
    files = spark.createDataFrame([("action.csv", "action", 1), ("war.csv", "war", 16)],
                                  "file_name string, category string, priority int")
    titles = spark.createDataFrame([("t1", "été", 100, 2004), ("t2", "Ete", 100, 2004), ("t3", "Ete", None, 2004)],
                                   "tconst string, primaryTitle string, runtimeMinutes int, year int")
    out = K.link_titles(titles, K.key_winners(cat, files), ["movie_id"])
    got = {r.tconst: (r.matched, r.movie_id) for r in out.collect()}
    assert got == {"t1": (1, "c1"), "t2": (1, "c1"), "t3": (0, None)}


def test_dedup_cascade_runs_once_over_all_files(spark):
    cols = ("movie_id string, movie_name string, year string, certificate string, runtime string, "
            "genre string, rating double, description string, director string, director_id string, "
            "star string, star_id string, votes string, gross double, source_file string")
    k1 = ("K1", "2000", None, "90 min")
    k2 = ("K2", "2001", None, "91 min")
    rows = [("id1", *k1, None, None, None, None, None, None, None, None, None, "a.csv"),
            ("id2", *k1, None, None, None, None, None, None, None, None, None, "a.csv"),
            ("id2", *k2, None, None, None, None, None, None, None, None, None, "b.csv")]
    cat = spark.createDataFrame(rows, cols)
    files = spark.createDataFrame([("a.csv", "a", 1), ("b.csv", "b", 2)], "file_name string, category string, priority int")
    _, merged = K.dedup_cascade(cat, files)
    assert [(r.movie_id, r.movie_name) for r in merged.collect()] == [("id1", "K1")]


def test_histogram_example(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    got = [(r.bin, r["count"]) for r in S.equal_width_histogram(df, "v", 2).orderBy("bin").collect()]
    assert got == [(1, 1), (2, 2)]


def test_histogram_constant_column_in_first_bin(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    got = [(r.bin, r["count"]) for r in S.equal_width_histogram(df, "v", 3).orderBy("bin").collect()]
    assert got == [(1, 2), (2, 0), (3, 0)]


def test_rank_auc_example(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, s double")
    assert S.rank_auc(df, "y", "s").first().auc == 0.875


def test_running_sum_matches_window(spark):
    df = spark.range(0, 3000).select((F.col("id") % 3).alias("g"), ((F.col("id") * 37) % 3001).alias("o"),
                                     F.lit(1).alias("one"))
    got = running_sum_before(df, ["g"], "o", "one", "before", partitions=7)
    w = Window.partitionBy("g").orderBy("o")
    want = df.select("g", "o", (F.row_number().over(w) - 1).alias("before"))
    assert sorted(map(tuple, got.select("g", "o", "before").collect())) == sorted(map(tuple, want.collect()))


def test_profile_and_missing_counts(spark):
    df = spark.createDataFrame([(1, "\\N"), (None, "x"), (3, None)], "a int, b string")
    prof = {r.column_name: r for r in S.profile(df, "t").collect()}
    assert prof["a"].non_null == 2 and prof["a"].mean == 2.0 and prof["a"].data_type == "int"
    assert prof["b"].non_null == 2 and prof["b"].mean is None
    miss = {r.column_name: (r.rows, r.missing, r.token) for r in S.missing_counts(df, "t", "\\N").collect()}
    assert miss == {"a": (3, 1, 0), "b": (3, 2, 1)}


def test_logistic_one_hot_option(spark):
    from marquee.models.training import LogisticLearner

    df = spark.createDataFrame([("a", 1.0, 1), ("b", 2.0, 0), ("a", 3.0, 1), ("c", 0.5, 0)] * 5,
                               "cat string, x double, label int")
    model = LogisticLearner(["cat"], ["x"], one_hot=True).fit(df)
    assert model.transform(df).count() == 20


@pytest.mark.parametrize("values", [[1.0] * 600 + [2.0] * 401 + [7.0] * 3, [1.0] * 500 + [2.0] * 500])
def test_exact_median_with_heavy_ties(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(4)
    assert S.exact_median(df, "x") == statistics.median(values)


def test_scale_settings():
    from marquee.session import scale_settings

    small = scale_settings(10 * 1024 ** 2, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_settings(100 * 1024 ** 4, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600


def test_running_sum_adds_few_offsets_and_keeps_null_groups(spark):
    rows = [(None if i % 3 == 0 else i % 200, i, 1) for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, o int, one int")
    got = running_sum_before(df, ["g"], "o", "one", "before", partitions=6)
    seen, want = {}, {}
    for g, o, _ in rows:
        want[o] = seen.get(g, 0)
        seen[g] = want[o] + 1
    assert {r.o: r.before for r in got.collect()} == want


def test_year_with_a_line_break_is_no_year(spark):
    from marquee.functions.text import year_text

    df = spark.createDataFrame([("2004\n",), (" 2004 ",), ("20041",), ("",)], "y string")
    assert [r[0] for r in df.select(year_text("y")).collect()] == [None, 2004, None, None]


def test_histogram_of_no_values_is_empty(spark):
    assert S.equal_width_histogram(ints(spark, [None, None]), "x", 50).collect() == []


def test_genre_flags_by_token_and_by_substring(spark):
    from marquee.functions.flags import genre_flags

    genres = spark.createDataFrame([("Sci-Fi, Sport",), ("scifi, sports",), (None,)], "genre string")
    tok = genres.select(*genre_flags("genre", ["sci-fi", "sports"], mode="token")).collect()
    assert [tuple(r) for r in tok] == [(1, 0), (0, 1), (0, 0)]
    sub = genres.select(*genre_flags("genre", ["scifi", "sports"])).collect()
    assert [tuple(r) for r in sub] == [(0, 0), (1, 1), (0, 0)]


def test_category_index_equals_string_indexer(spark):
    from pyspark.ml.feature import StringIndexer

    from marquee.operators.categories import CategoryIndex

    rng = random.Random(6)
    values = [None, "", "é", "z", "Z", "a b", *(f"nm{k}" for k in range(40))]
    df = spark.createDataFrame([(rng.choice(values), rng.choice(values[:8]), "kept") for _ in range(500)], "person string, other string, value string")
    new = spark.createDataFrame([("unseen", "é", "kept")], df.schema)
    got = CategoryIndex(df, ["person", "other"]).transform(df.union(new))
    for c in ("person", "other"):
        model = StringIndexer(inputCol=c, outputCol="want", handleInvalid="keep").fit(df)
        assert all(r[0] == r[1] for r in model.transform(got).select(f"{c}__idx", "want").collect())


def test_contested_catalogue_keys_go_to_the_smallest_row(spark):
    row = {c: None for c in SCHEMAS["catalogue"].names} | {
        "movie_id": "tt1", "movie_name": "Same", "year": "2000", "runtime": "90 min", "source_file": "a.csv"}
    rows = [row | {"description": d, "genre": g} for d, g in (("b", "War"), ("a", "Action"), ("a", "Action"), (None, "War"))]
    rows += [row | {"movie_id": "tt2", "movie_name": "Other", "genre": "Crime"}] * 2
    files = spark.createDataFrame([("a.csv", "a", 3)], SCHEMAS["catalogue_files"])
    winners = K.key_winners(spark.createDataFrame(rows, SCHEMAS["catalogue"]), files, ["genre", "description"])
    assert {(r.name_key, r.genre, r.description, r.priority, r.candidates) for r in winners.collect()} == {
        ("same", "Action", "a", 3, 4), ("other", "Crime", None, 3, 2)}


def test_outlier_filter_of_a_single_row(spark):
    from marquee.operators.impute import outlier_filter

    assert outlier_filter(spark.createDataFrame([(5.0,), (None,)], "x double"), "x", 2).collect() == []
    few = spark.createDataFrame([(x,) for x in (98.0, 99.0, 100.0, 101.0, 900.0)], "x double")
    assert sorted(r.x for r in outlier_filter(few, "x", 2).collect()) == [98.0, 99.0, 100.0, 101.0]
