"""Hot keys: one person credited on a third of all edges and one movie
holding a third of them. Results must equal a brute-force computation."""

from __future__ import annotations

import pandas as pd
import pytest

from marquee.operators import credits as C
from marquee.operators.stats import running_sum_before


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up credits: person p0 and movie m0 are each on a third of all edges.
    n = 3000
    rows = []
    for i in range(n):
        person = "p0" if i % 3 == 0 else f"p{i % 97 + 1}"
        movie = "m0" if i % 3 == 1 else f"m{i % 211 + 1}"
        rows.append(("director" if i % 2 else "writer", movie, person, i))
    edges = spark.createDataFrame(rows, "role string, movie string, person string, rec long")
    labels = spark.createDataFrame([(f"m{j}", j % 2) for j in range(0, 212)], "movie string, label int")
    return edges, labels, pd.DataFrame(rows, columns=["role", "movie", "person", "rec"])


def brute_scores(pdf: pd.DataFrame, labels: dict) -> dict:
    e = pdf.assign(label=pdf.movie.map(labels))
    means = e.dropna(subset=["label"]).groupby(["role", "person"]).label.mean()
    e = e.join(means.rename("lm"), on=["role", "person"])
    return {k: v for k, v in e.groupby(["role", "movie"]).lm.mean().items()}


def test_scores_with_hot_person_and_movie(spark, skewed):
    edges, labels, pdf = skewed
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    got = {(r.role, r.movie): r.score for r in C.credit_target_scores(edges.repartition(6), labels).collect()}
    want = brute_scores(pdf, {r.movie: r.label for r in labels.collect()})
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (got[k] is None and pd.isna(v)) or got[k] == pytest.approx(v)


def test_positions_within_hot_movie(spark, skewed):
    edges, _, pdf = skewed
    ones = edges.selectExpr("role", "movie", "rec", "1 AS one")
    got = running_sum_before(ones, ["role", "movie"], "rec", "one", "before", partitions=9)
    hot = {r.rec: r.before for r in got.where("movie = 'm0'").collect()}
    ranks = pdf[pdf.movie == "m0"].groupby("role").rec.rank(method="first").astype(int) - 1
    want = dict(zip(pdf[pdf.movie == "m0"].rec, ranks))
    assert hot == want
    # The hot movie is spread over several range partitions, not one task.
    parts = (ones.where("movie = 'm0'").repartitionByRange(9, "role", "movie", "rec")
             .selectExpr("spark_partition_id() AS p").distinct().count())
    assert parts > 1
