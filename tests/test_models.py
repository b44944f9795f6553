"""Model jobs: invariants, since fitted values are not fixed."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from marquee.models import training as M
from marquee.plans import features as FT, models as PM, profiling as P

BASE = data_dir("sf0.01")
SMALL = data_dir("sf0.001")


def test_train_test_split_share_and_stability(spark):
    a = FT.train_test_split(spark, BASE)
    n = a.count()
    share = a.where("part = 'holdout'").count() / n
    assert abs(share - 0.2) <= 0.01 + 3 / math.sqrt(n)
    b = FT.train_test_split(spark, BASE)
    assert dict(a.collect()) == dict(b.repartition(3).collect())


def test_stratified_folds_balanced(spark):
    df = spark.range(0, 1003).select(F.col("id").cast("string").alias("tconst"),
                                     (F.col("id") % 3 == 0).cast("int").alias("label"))
    folded = M.stratified_folds(df, "label", "tconst", 10)
    per = folded.groupBy("fold").agg(F.count("*").alias("n"), F.sum("label").alias("pos")).collect()
    assert len(per) == 10
    total_pos = df.where("label = 1").count()
    for r in per:
        assert abs(r.pos - total_pos / 10) <= 1
        assert abs((r.n - r.pos) - (1003 - total_pos) / 10) <= 1


def test_training_rows_are_spread_over_the_cores(spark):
    assert [M.fit_partitions(n) for n in (0, 25_000, 60_000, 400_000, 3_200_000)] == [1, 1, 3, 16, 32]
    rows = M.fit_input(spark.range(60_000).select(F.col("id").cast("string").alias("tconst")))
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 3 and max(sizes) < 21_000
    rows.unpersist()


def test_tuning_chooses_best_and_first_on_ties():
    s = [M.Setting(1, 1, 0.1), M.Setting(2, 1, 0.1), M.Setting(3, 1, 0.1)]
    assert M.choose([(s[0], 0.5), (s[1], 0.7), (s[2], 0.7)]) == s[1]
    assert [x.trees for x in M.grid([300, 100], [3], [0.2, 0.1])] == [100, 100, 300, 300]


def test_fit_logistic_scores_holdout(spark):
    out = PM.fit_logistic(spark, BASE)
    split = FT.train_test_split(spark, BASE)
    rows = out.collect()
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    assert all(r.prediction == int(r.probability > 0.5) for r in rows)
    holdout = {r.tconst for r in split.where("part = 'holdout'").collect()}
    assert {r.tconst for r in rows} <= holdout
    accuracy = sum(r.prediction == r.label for r in rows) / len(rows)
    majority = max(sum(r.label for r in rows), len(rows) - sum(r.label for r in rows)) / len(rows)
    assert accuracy >= majority - 0.05


def test_forest_decodes_with_training_index(spark):
    out = PM.fit_forest(spark, SMALL)
    rows = out.collect()
    assert rows and all(r.predicted_label is not None for r in rows)
    assert len({r.tconst for r in rows}) == len(rows)


def test_batch_predict_one_row_per_hidden_title(spark):
    out = PM.batch_predict(spark, SMALL).collect()
    hidden = spark.read.parquet(f"{SMALL}/hidden_titles.parquet")
    assert sorted(r["index"] for r in out) == sorted(r["index"] for r in hidden.select("index").collect())
    assert all((r.label_text == "True") == (r.probability > 0.5) for r in out)


def test_index_to_label_tie_goes_to_false(spark):
    df = spark.createDataFrame([("True",), ("False",)], "label_text string")
    idx = {r.label_text: r.idx for r in P.frequency_index(df, "label_text").collect()}
    assert idx == {"False": 0, "True": 1, None: 2}


def test_cross_validation_matches_spark_cross_validator(spark):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator

    table = FT.count_feature_table(spark, SMALL)
    vec = PM.with_vector(table, FT.COUNT_FEATURES).where("split = 'train' AND label IS NOT NULL")
    settings = M.grid([2, 3], [2], [0.1])
    results, model = M.tune_cross_validated(vec, settings, folds=3)
    folded = M.stratified_folds(vec, "label", "tconst", 3)
    base = GBTClassifier(labelCol="label", featuresCol="features", seed=M.SPLIT_SEED, cacheNodeIds=True)
    maps = [{base.maxIter: s.trees, base.maxDepth: s.depth, base.stepSize: s.step} for s in settings]
    cv = CrossValidator(estimator=base, estimatorParamMaps=maps, numFolds=3, foldCol="fold",
                        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy"))
    want = cv.fit(folded).avgMetrics
    assert [round(m, 12) for _, m in results] == [round(m, 12) for m in want]
    assert model.getNumTrees == M.choose(results).trees


def test_first_trees_equal_a_shorter_fit(spark):
    rows = PM.with_vector(spark.range(600).select(
        F.col("id").cast("string").alias("tconst"), (F.col("id") % 7).alias("a"), (F.col("id") * 37 % 101).alias("b"),
        ((F.col("id") % 7 + F.col("id") * 37 % 101) % 3 == 0).cast("int").alias("label")), ["a", "b"])
    train, valid = M.fit_input(rows.where("tconst % 4 <> 0")), rows.where("tconst % 4 = 0")
    settings = M.grid([2, 5, 8], [3], [0.1, 0.3])
    for setting, auc in M.tune_on_split(train, valid, settings):
        model = M.boosted(setting).fit(train)
        assert auc == M.auc_of(model.transform(valid))
    assert [len(g) for g in M.shared_fits(settings)] == [3, 3]


def test_single_fits_equal_the_trees_of_spark_ml(spark):
    rows = M.fit_input(PM.with_vector(spark.range(3000).select(
        F.col("id").cast("string").alias("tconst"), (F.col("id") % 7).alias("a"), (F.col("id") * 379 % 1009).alias("b"), F.lit(1).alias("same"),
        (1 + F.col("id") % 2).cast("double").alias("weight"),
        ((F.col("id") % 7) * 100 + F.col("id") * 379 % 1009 + F.col("id") * 31 % 211 > 900).cast("int").alias("label")), ["a", "b", "same"]))
    setting = M.Setting(7, 3, 0.2)
    for weight in (None, "weight"):
        learner = M.boosted(setting)
        want = (learner.setWeightCol(weight) if weight else learner).fit(rows)
        model = M.fit_setting(rows, setting, weight)
        score = lambda m: [r.p for r in m.transform(rows).orderBy("tconst").select(M.positive_probability().alias("p")).collect()]
        assert score(model) == pytest.approx(score(want), abs=1e-12)
        assert list(model.featureImportances.toArray()) == pytest.approx(list(want.featureImportances.toArray()))


def test_single_fits_scan_rows_in_few_tasks(spark):
    """Their jobs don't start a task for every partition of a large table."""
    rows = PM.with_vector(spark.range(0, 4000, 1, 100).select((F.col("id") % 30).alias("a"), (F.col("id") % 30 > 20).cast("int").alias("label")), ["a"])
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("single-fit", "")
    try:
        model = M.fit_setting(rows, M.Setting(6, 2, 0.1))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    sizes = [jobs.getStageInfo(s).numTasks for j in jobs.getJobIdsForGroup("single-fit") for s in jobs.getJobInfo(j).stageIds if jobs.getStageInfo(s)]
    assert sum(n > spark.sparkContext.defaultParallelism for n in sizes) <= 5
    assert M.accuracy_of(model.transform(rows)) == 1
