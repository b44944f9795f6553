"""Splits, classifier builders, grid tuning and evaluation on Spark ML.

* Splits and folds are pure functions of a seed and the row key, so they do
  not change with partitioning (``randomSplit`` does).
* Grid search fits concurrently from one thread pool, as Spark ML's own tuners
  do with ``parallelism``; every fit is itself a distributed job. Settings that
  differ in their number of trees alone share one fit.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import (IndexToString, OneHotEncoder, StringIndexer, VectorAssembler,
                                VectorIndexer)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.random import stable_uniform
from marquee.models.boosting import fit_boosted_trees
from marquee.operators.categories import CategoryIndex
from marquee.operators.stats import rank_auc, running_sum_before

# Boosted-tree grids of the rating classifiers: trees, depth, step.
FLAGSHIP_GRID = ([100, 200, 300], [3, 5, 7], [0.1, 0.15, 0.2])
CREDIT_CV_GRID = ([100, 200, 300], [3, 5, 7], [0.01, 0.1, 0.3])
CATALOGUE_CV_GRID = ([100, 200, 300, 400, 500], [3, 5, 7], [0.05, 0.1, 0.15, 0.2])

SPLIT_SEED = 42
FOLD_SEED = 4242


def holdout_part(key: str | Column = "tconst", seed: int = SPLIT_SEED,
                 holdout: float = 0.2) -> Column:
    """'train' or 'holdout', a pure function of the seed and the key."""
    return F.when(stable_uniform(seed, key) < 1.0 - holdout, "train").otherwise("holdout")


def stratified_folds(df: DataFrame, label: str, key: str, k: int, seed: int = FOLD_SEED) -> DataFrame:
    """Adds ``fold`` (0..k-1): within each label, rows in a seeded random
    order are dealt round-robin, so every fold's share of each label is
    within one row of the overall share.

    The deal position is a range-partitioned running count, so the two label
    groups (each about half of the data) are not ranked in a single task.
    """
    keyed = df.select("*", F.struct(stable_uniform(seed, key), F.col(key)).alias("__u"), F.lit(1).alias("__one"))
    ranked = running_sum_before(keyed, [label], "__u", "__one", "__pos")
    return ranked.withColumn("fold", (F.col("__pos") % k).cast("int")).drop("__u", "__one", "__pos")


def positive_probability(col: str = "probability") -> Column:
    """Probability of class 1 from a Spark ML probability vector."""
    return vector_to_array(F.col(col))[1]


def assembler(features: list[str], output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol=output, handleInvalid="error")


def check_numeric(df: DataFrame, features: list[str]) -> None:
    """Trees and regressions need numeric, NULL-free inputs; fail early."""
    types = dict(df.dtypes)
    bad = [c for c in features if types.get(c) not in ("int", "bigint", "double", "float", "smallint")]
    if bad:
        raise TypeError(f"features must be numeric: {bad}")


@dataclass(frozen=True)
class Setting:
    trees: int
    depth: int
    step: float


def grid(trees: list[int], depths: list[int], steps: list[float]) -> list[Setting]:
    """Settings in ascending (trees, depth, step) order."""
    return [Setting(t, d, s) for t, d, s in itertools.product(sorted(trees), sorted(depths), sorted(steps))]


def boosted(setting: Setting, label: str = "label", seed: int = SPLIT_SEED) -> GBTClassifier:
    """Gradient-boosted trees for one setting. Each level walks its small tree
    again: that takes less time than to keep a table of every row's node, and
    gives the same trees."""
    return GBTClassifier(labelCol=label, featuresCol="features", maxIter=setting.trees,
                         maxDepth=setting.depth, stepSize=setting.step, seed=seed)


def fit_setting(rows: DataFrame, setting: Setting, weight: str | None = None) -> GBTClassificationModel:
    """Boosted trees of one setting. They are those of :func:`boosted`, up to the choice
    of bins; a single fit takes less time this way, the more rows the less."""
    return fit_boosted_trees(rows, setting.trees, setting.depth, setting.step, weight=weight)


def fit_partitions(rows: int) -> int:
    """Partitions of a training input: up to 16 of at least 25,000 rows, then as
    many as hold 100,000 each.

    Tree learners run several jobs per tree. Tiny partitions only add scheduling
    cost to each, and a few large ones leave cores idle. The number depends on the
    rows alone, so that a fit is the same on every cluster."""
    return max(1, min(16, -(-rows // 25_000)), -(-rows // 100_000))


def fit_input(df: DataFrame, key: str = "tconst") -> DataFrame:
    """Caches a training input in :func:`fit_partitions`. Rows are computed once,
    then dealt and ordered by ``key``: learners that sample rows see the same order
    on every run."""
    rows = df.cache()
    dealt = rows.repartition(fit_partitions(rows.count()), key).sortWithinPartitions(key).cache()
    dealt.count()
    rows.unpersist()
    return dealt


def default_parallelism(df: DataFrame) -> int:
    """Concurrent fits: twice the cores, since a small fit spends much of
    each tree iteration waiting on job scheduling rather than computing."""
    return max(2, min(32, 2 * df.sparkSession.sparkContext.defaultParallelism))


@dataclass(frozen=True)
class Trial:
    """One way to train a model: rows with ``tconst``, ``label`` and ``features``, and
    optionally a column of row weights. It is judged on ``holdout``."""

    train: DataFrame
    holdout: DataFrame
    features: list[str]
    weight: str | None = None


def compare_trials(trials: dict[str, Trial], setting: Setting, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fits boosted trees of one setting for each trial, all at once, and scores its
    holdout rows: trial, tconst, label, probability, prediction and ``keep`` columns."""

    def run(item: tuple[str, Trial]) -> DataFrame:
        name, trial = item
        check_numeric(trial.train, trial.features)
        vector = assembler(trial.features)
        rows = fit_input(vector.transform(trial.train).select("tconst", "label", "features", *([trial.weight] if trial.weight else [])))
        model = fit_setting(rows, setting, trial.weight)
        rows.unpersist()
        scored = model.transform(vector.transform(trial.holdout)).withColumn("probability", positive_probability())
        return scored.select(F.lit(name).alias("trial"), "tconst", "label", "probability",
                             (F.col("probability") > 0.5).cast("int").alias("prediction"), *keep)

    with ThreadPoolExecutor(len(trials)) as pool:
        return reduce(DataFrame.unionByName, pool.map(run, trials.items()))


def trial_metrics(scored: DataFrame) -> DataFrame:
    """Per trial: n, positives, auc (ties averaged; NULL with one label only),
    accuracy, and the share found of each label."""
    right = (F.col("label") == F.col("prediction")).cast("double")
    shares = scored.groupBy("trial").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").cast("long").alias("positives"), F.avg(right).alias("accuracy"),
        F.avg(F.when(F.col("label") == 1, right)).alias("recall_true"), F.avg(F.when(F.col("label") == 0, right)).alias("recall_false"))
    return shares.join(rank_auc(scored, "label", "probability", group="trial").select("trial", "auc"), "trial", "left")


def auc_of(scored: DataFrame, label: str = "label") -> float:
    """ROC AUC of the raw score (ties averaged: no binning)."""
    ev = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction",
                                       metricName="areaUnderROC", numBins=0)
    return ev.evaluate(scored)


def accuracy_of(scored: DataFrame, label: str = "label") -> float:
    return MulticlassClassificationEvaluator(labelCol=label, predictionCol="prediction",
                                             metricName="accuracy").evaluate(scored)


def first_trees(model: GBTClassificationModel, trees: int) -> GBTClassificationModel:
    """The model as it was after its first ``trees`` trees. Boosting only ever
    adds trees, so this is what a shorter fit gives."""
    if trees >= model.getNumTrees:
        return model
    sc = SparkContext.getOrCreate()
    gateway, ml = sc._gateway, sc._jvm.org.apache.spark.ml
    kept = gateway.new_array(ml.regression.DecisionTreeRegressionModel, trees)
    weights = gateway.new_array(sc._jvm.double, trees)
    every = model._java_obj.trees()
    for k, weight in enumerate(model.treeWeights[:trees]):
        kept[k], weights[k] = every[k], weight
    return GBTClassificationModel(ml.classification.GBTClassificationModel(model.uid, kept, weights))


def shared_fits(settings: list[Setting]) -> list[list[Setting]]:
    """Settings that one fit serves, which differ in ``trees`` alone; the
    longest fits first, which keeps a pool full to the end."""
    groups: dict[tuple[int, float], list[Setting]] = {}
    for s in settings:
        groups.setdefault((s.depth, s.step), []).append(s)
    return sorted(groups.values(), key=lambda g: -max(s.trees * 2 ** s.depth for s in g))


def fit_and_score(train: DataFrame, valid: DataFrame, settings: list[Setting], label: str,
                  metric: Callable[[DataFrame, str], float]) -> dict[Setting, float]:
    """``metric`` on ``valid`` for settings that one fit serves."""
    model = boosted(max(settings, key=lambda s: s.trees), label).fit(train)
    return {s: metric(first_trees(model, s.trees).transform(valid), label) for s in settings}


def tune_on_split(train: DataFrame, valid: DataFrame, settings: list[Setting], label: str = "label",
                  parallelism: int | None = None) -> list[tuple[Setting, float]]:
    """Scores every setting, fitted on ``train`` (vector column ``features``),
    on ``valid`` by AUC."""
    train, valid = fit_input(train), valid.cache()
    done: dict[Setting, float] = {}
    with ThreadPoolExecutor(parallelism or default_parallelism(train)) as pool:
        for part in pool.map(lambda group: fit_and_score(train, valid, group, label, auc_of), shared_fits(settings)):
            done |= part
    train.unpersist()
    valid.unpersist()
    return [(s, done[s]) for s in settings]


def choose(results: list[tuple[Setting, float]]) -> Setting:
    """The best metric; ties go to the first setting in grid order."""
    best = max(r[1] for r in results)
    return next(s for s, m in results if m == best)


def tune_cross_validated(data: DataFrame, settings: list[Setting], folds: int = 10,
                         label: str = "label", key: str = "tconst",
                         parallelism: int | None = None):
    """k-fold grid search by mean accuracy with label-stratified folds;
    refits the best setting on all rows. Returns (results, best model).

    All fits of all folds go into one pool, largest first, so long fits of one
    fold overlap with the next fold's instead of leaving cores idle at each
    fold's end. Each fit is trained on the other folds and scored on its own, as
    ``CrossValidator`` with a fold column does."""
    folded = fit_input(stratified_folds(data, label, key, folds))

    def run(job: tuple[list[Setting], int]) -> dict[Setting, float]:
        group, f = job
        return fit_and_score(folded.where(F.col("fold") != f), folded.where(F.col("fold") == f), group, label, accuracy_of)

    sums = dict.fromkeys(settings, 0.0)
    with ThreadPoolExecutor(parallelism or default_parallelism(data)) as pool:
        for part in pool.map(run, itertools.product(shared_fits(settings), range(folds))):
            for s, accuracy in part.items():
                sums[s] += accuracy
    results = [(s, sums[s] / folds) for s in settings]
    best = boosted(choose(results), label).fit(folded)
    folded.unpersist()
    return results, best


class LogisticLearner:
    """Logistic regression on categories, indexed by falling frequency, and numbers.

    By default a category's index itself is the input; ``one_hot`` expands each index
    into indicators instead, so ranks do not act as magnitudes."""

    def __init__(self, categorical: list[str], numeric: list[str], label: str = "label", one_hot: bool = False):
        self.categorical, self.numeric, self.label, self.one_hot = categorical, numeric, label, one_hot

    def fit(self, df: DataFrame) -> LogisticScorer:
        index = CategoryIndex(df, self.categorical)
        inputs, stages = [f"{c}__idx" for c in self.categorical], []
        if self.one_hot:
            hot = [f"{c}__hot" for c in self.categorical]
            stages, inputs = [OneHotEncoder(inputCols=inputs, outputCols=hot, handleInvalid="keep")], hot
        stages += [assembler(inputs + self.numeric), LogisticRegression(labelCol=self.label, featuresCol="features")]
        rows = index.transform(df).cache()
        model = Pipeline(stages=stages).fit(rows)
        rows.unpersist()
        return LogisticScorer(index, model)


@dataclass(frozen=True)
class LogisticScorer:
    index: CategoryIndex
    model: PipelineModel

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(self.index.transform(df))


def forest_pipeline(features: list[str], label_text: str = "label_text", trees: int = 10,
                    max_categories: int = 4, seed: int = SPLIT_SEED,
                    label_rows: DataFrame | None = None,
                    slot_rows: DataFrame | None = None) -> Pipeline:
    """Random forest whose class index comes from the label text by falling
    frequency and whose predictions are decoded with that same index.

    With ``label_rows`` the class index, and with ``slot_rows`` the
    categorical feature slots (at most ``max_categories`` distinct values),
    are learned from those rows - typically all training rows - rather than
    from the fitting part only."""
    label_index = StringIndexer(inputCol=label_text, outputCol="label_idx",
                                stringOrderType="frequencyDesc")
    vec = assembler(features, "raw_features")
    slots = VectorIndexer(inputCol="raw_features", outputCol="features", maxCategories=max_categories)
    if label_rows is not None:
        label_index = label_index.fit(label_rows)
    if slot_rows is not None:
        slots = slots.fit(vec.transform(slot_rows))
    forest = RandomForestClassifier(labelCol="label_idx", featuresCol="features", numTrees=trees, seed=seed)
    return Pipeline(stages=[label_index, vec, slots, forest])


def decode_labels(model: PipelineModel, scored: DataFrame, out: str = "predicted_text") -> DataFrame:
    """Maps predicted class indexes back to label text with the fitted index."""
    labels = model.stages[0].labels
    return IndexToString(inputCol="prediction", outputCol=out, labels=labels).transform(scored)


def label_text(prediction: Column) -> Column:
    """'True' for class 1, 'False' for class 0, NULL stays NULL."""
    return F.when(prediction == 1, "True").when(prediction == 0, "False")
