"""Comparisons of feature sets and training methods: fair features, and figures
that agree with each other. Fitted values themselves are not fixed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from marquee.models import training as M
from marquee.plans import experiments as X
from marquee.plans.features import flagship_feature_columns, labelled_features
from marquee.sources.tables import Tables

SMALL = data_dir("sf0.001")
QUICK = M.Setting(3, 2, 0.1)


def features(spark, flipped=None):
    """Features by title, with the labels of the ``flipped`` titles turned round."""
    t = Tables(spark, SMALL)
    if flipped is not None:
        t.titles = t.titles.withColumn("label", F.when(flipped, ~F.col("label")).otherwise(F.col("label")))
    rows = labelled_features(t, flagship_feature_columns()).drop("label").collect()
    return {r.tconst: [round(x, 9) if isinstance(x, float) else x for x in r] for r in rows}


def test_holdout_labels_change_no_feature(spark):
    assert features(spark) == features(spark, M.holdout_part() == "holdout")


def test_a_title_s_own_label_changes_none_of_its_features(spark):
    before = features(spark)
    changed = 0
    for title in sorted(t for t, row in before.items() if row[0] == "train")[:3]:
        after = features(spark, F.col("tconst") == title)
        assert after[title] == before[title]
        changed += after != before
    assert changed


def test_feature_sets_share_their_holdout(spark):
    rows = X.feature_group_effect(spark, SMALL, QUICK).collect()
    holdout = sum(row[0] == "holdout" for row in features(spark).values())
    assert sorted(r.feature_set for r in rows) == sorted(X.FEATURE_SETS)
    assert all(r.n == holdout and 0 <= r.auc <= 1 and 0 <= r.accuracy <= 1 for r in rows)


def test_imputation_drops_only_incomplete_training_rows(spark):
    rows = {r.method: r for r in X.imputation_effect(spark, SMALL, QUICK).collect()}
    parts = [row[0] for row in features(spark).values()]
    assert {r.n for r in rows.values()} == {parts.count("holdout")}
    assert rows["mean"].train_rows == rows["median"].train_rows == parts.count("train") >= rows["drop"].train_rows


def test_recalls_add_up_to_the_accuracy(spark):
    for r in X.label_balance_effect(spark, SMALL, QUICK).collect():
        assert r.accuracy * r.n == pytest.approx(r.recall_true * r.positives + r.recall_false * (r.n - r.positives))


def test_segments_add_up(spark):
    rows = X.prediction_error_profile(spark, SMALL, QUICK).collect()
    total = next(r for r in rows if r.segment == "all")
    for segment in ("decade", "matched"):
        own = [r for r in rows if r.segment == segment]
        assert (sum(r.n for r in own), sum(r.positives for r in own)) == (total.n, total.positives)


def test_importance_is_a_share_of_all_gains(spark):
    table = M.assembler(["a", "b", "same"]).transform(spark.range(400).select(
        F.col("id").cast("string").alias("tconst"), (F.col("id") % 10).alias("a"), (F.col("id") * 7 % 31).alias("b"), F.lit(1).alias("same"),
        ((F.col("id") % 10 > 6) | (F.col("id") * 7 % 31 > 25)).cast("int").alias("label")))
    model, gains = M.boosted(M.Setting(4, 3, 0.1)).fit(M.fit_input(table)), [0.0, 0.0, 0.0]

    def walk(node):
        if node.getClass().getSimpleName() == "InternalNode":
            gains[node.split().featureIndex()] += node.gain() * node.impurityStats().count()
            walk(node.leftChild())
            walk(node.rightChild())

    for tree in model._java_obj.trees():
        walk(tree.rootNode())
    assert list(model.featureImportances.toArray()) == pytest.approx([g / sum(gains) for g in gains])
    assert gains[2] == 0


def test_importance_of_every_flagship_feature(spark):
    first, second = ({r.feature: r.importance for r in X.feature_importance(spark, SMALL, QUICK).collect()} for _ in range(2))
    assert first == second and sorted(first) == sorted(flagship_feature_columns())
    assert sum(first.values()) == pytest.approx(1) and min(first.values()) >= 0
