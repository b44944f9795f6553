"""Scores that leave out a title's own label, distances between distributions,
runtime tolerance and table checks, on small tables worked out by hand."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from marquee.operators import credits as C
from marquee.operators.integrity import conflicting_ids, rows_by_id
from marquee.operators.stats import distribution_distance
from marquee.plans import catalogue as K

EDGES = "role string, movie string, person string, rec long"


def test_record_without_the_own_title(spark):
    edges = spark.createDataFrame([("director", m, "nm1", i) for i, m in enumerate(("m1", "m2", "m3", "m4", "m3"))]
                                  + [("writer", "m1", "nm1", 9), ("director", "m1", "\\N", 10)], EDGES)

    def records(labels):
        found = C.track_records_without_own_title(edges, spark.createDataFrame(labels, "movie string, label int"))
        return {(r.role, r.movie): (r.label_mean, r.label_mean_without) for r in found.collect()}

    got = records([("m1", 1), ("m2", 0), ("m3", 1), ("m4", None)])
    assert got == {("director", "m1"): (0.75, pytest.approx(2 / 3)), ("director", "m2"): (0.75, 1.0),
                   ("director", "m3"): (0.75, 0.5), ("writer", "m1"): (1.0, None)}
    flipped = records([("m1", 0), ("m2", 0), ("m3", 1), ("m4", None)])
    assert flipped["director", "m1"][1] == got["director", "m1"][1]


def test_out_of_fold_scores(spark):
    edges = spark.createDataFrame([("director", m, "nm1", i) for i, m in enumerate(("m1", "m2", "m3", "new"))], EDGES)
    labels = spark.createDataFrame([("m1", 1, 0), ("m2", 0, 0), ("m3", 1, 1)], "movie string, label int, fold int")
    got = {r.movie: (r.director_score, r.writer_score) for r in C.out_of_fold_scores(edges, labels).collect()}
    assert got == {"m1": (1.0, None), "m2": (1.0, None), "m3": (0.5, None), "new": (pytest.approx(2 / 3), None)}


def test_labels_of_a_fold_change_no_score_in_it(spark):
    rng = random.Random(5)
    edges = spark.createDataFrame([(rng.choice(("director", "writer")), f"m{rng.randrange(60)}", f"nm{rng.randrange(12)}", i)
                                   for i in range(400)], EDGES)
    rows = [(f"m{k}", rng.randrange(2), k % 3) for k in range(50)]
    def scores(labels):
        found = C.out_of_fold_scores(edges, spark.createDataFrame(labels, "movie string, label int, fold int"))
        return {r.movie: [x if x is None else round(x, 12) for x in r[1:]] for r in found.collect()}

    before, after = scores(rows), scores([(m, 1 - y if f == 0 else y, f) for m, y, f in rows])
    inside = {m for m, _, f in rows if f == 0}
    assert all(before[m] == after[m] for m in inside & set(before))
    assert any(before[m] != after[m] for m in set(before) - inside)


def test_distribution_distance(spark):
    learned = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4)] + [("b", 1.0), ("c", None)], "feature string, value double")
    others = spark.createDataFrame([("x", "a", 3.0), ("x", "a", 4.0), ("y", "a", None), ("x", "b", 1.0), ("x", "b", 1.0), ("x", "c", 7.0)],
                                   "split string, feature string, value double")
    got = {(r.split, r.feature): (r.n_reference, r.n_group, r.distance) for r in distribution_distance(learned, others, "split").collect()}
    assert got == {("x", "a"): (4, 2, 0.5), ("y", "a"): (4, 0, None), ("x", "b"): (1, 2, 0.0), ("x", "c"): (0, 1, None)}


def test_links_grow_with_the_tolerance(spark):
    base = data_dir("sf0.01")
    linked = {(r.split, r.tolerance): r.linked for r in K.runtime_key_tolerance(spark, base).collect()}
    exact = K.link_catalogue(spark, base).groupBy("split").agg(F.sum("matched")).collect()
    assert {split: linked[split, 0] for split, _ in exact} == dict(map(tuple, exact))
    assert all(linked[s, t] <= linked[s, t + 1] for s, t in linked if t < 5)


def test_conflicts_and_presence(spark):
    rows = spark.createDataFrame([("a", None, "x", 1), ("a", None, "x", 2), ("b", None, "x", 1), ("b", "x", None, 1), ("c", "q", "q", 1)],
                                 "id string, p string, q string, file int")
    assert {tuple(r) for r in conflicting_ids(rows, "id", ("file",)).collect()} == {("b", 2)}
    assert {tuple(r) for r in conflicting_ids(rows, "id").collect()} == {("a", 2), ("b", 2)}
    held = rows_by_id({"left": [(rows, "id")], "right": [(rows.where("id > 'a'"), "id"), (rows.where("id = 'c'"), "p")]})
    assert {tuple(r) for r in held.collect()} == {("a", 2, 0), ("b", 2, 2), ("c", 1, 1), ("q", 0, 1)}
