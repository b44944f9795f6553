"""What the rating classifier owes to its features and to how it is trained.

Each job fits boosted trees of one setting in several ways on the same titles and
judges them on the same holdout titles, whose labels nothing is learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.flags import genre_flag_names
from marquee.models import training as M
from marquee.operators import titles as T
from marquee.operators.stats import exact_medians
from marquee.plans.features import COUNT_FEATURES, build_count_feature_table, flagship_feature_columns, labelled_features
from marquee.plans.models import FIT_SETTING, flagship_rows
from marquee.plans.titles import resolved_titles
from marquee.session import shared_dir
from marquee.sources.tables import Tables

BASE_FEATURES = ["year", "runtimeMinutes", "numVotes"]
#: The feature sets whose worth is measured.
FEATURE_SETS = {
    "base": BASE_FEATURES,
    "credit_scores": [*BASE_FEATURES, "director_score", "writer_score"],
    "credit_counts": [*BASE_FEATURES, "num_directors", "num_writers"],
    "counts_catalogue": COUNT_FEATURES,
    "flagship": flagship_feature_columns(),
}


def _parts(rows: DataFrame, part: str = "split") -> tuple[DataFrame, DataFrame]:
    """The 'train' and 'holdout' rows, computed once."""
    shared_dir(rows.sparkSession)
    rows = rows.checkpoint()
    return rows.where(F.col(part) == "train"), rows.where(F.col(part) == "holdout")


def feature_group_effect(spark: SparkSession, base: str, setting: M.Setting = FIT_SETTING) -> DataFrame:
    """What each group of features adds: holdout AUC and accuracy per feature set.
    Credit scores leave out a title's own label."""
    every = list(dict.fromkeys(f for features in FEATURE_SETS.values() for f in features))
    train, holdout = _parts(labelled_features(Tables(spark, base), every))
    scored = M.compare_trials({name: M.Trial(train, holdout, features) for name, features in FEATURE_SETS.items()}, setting)
    return M.trial_metrics(scored).select(F.col("trial").alias("feature_set"), "n", "auc", "accuracy")


def imputation_effect(spark: SparkSession, base: str, setting: M.Setting = FIT_SETTING) -> DataFrame:
    """How missing runtimes and votes are best treated: rows left out, or gaps filled
    with the mean or the median of the training part. Holdout rows all stay."""
    rows = T.with_year(resolved_titles(Tables(spark, base))).where(F.col("label").isNotNull()).select(
        "tconst", F.col("label").cast("int").alias("label"), *[F.col(c).cast("double").alias(c) for c in BASE_FEATURES],
        M.holdout_part().alias("part"))
    train, holdout = _parts(rows, "part")
    medians = {c: median for c, (_, median) in exact_medians(train, BASE_FEATURES).items()}
    means = train.agg(*[F.avg(c).alias(c) for c in BASE_FEATURES]).first().asDict() | {"year": medians["year"]}
    # A column without any value has no mean; it is then the same in every row.
    fill = lambda df, values: df.fillna({c: v if v is not None else 0.0 for c, v in values.items()})
    complete = train.dropna(subset=["runtimeMinutes", "numVotes"])
    ways = {"drop": (fill(complete, means), fill(holdout, means)), "mean": (fill(train, means), fill(holdout, means)),
            "median": (fill(train, medians), fill(holdout, medians))}
    scored = M.compare_trials({name: M.Trial(*parts, BASE_FEATURES) for name, parts in ways.items()}, setting)
    sizes = train.agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col("runtimeMinutes").isNotNull() & F.col("numVotes").isNotNull()).alias("complete"))
    fitted = sizes.select(F.explode(F.create_map(*[x for name in ways for x in (
        F.lit(name), F.col("complete" if name == "drop" else "all"))])).alias("trial", "train_rows"))
    return M.trial_metrics(scored).join(fitted, "trial").select(F.col("trial").alias("method"), "train_rows", "n", "auc", "accuracy")


def _count_rows(t: Tables) -> tuple[DataFrame, DataFrame]:
    rows = build_count_feature_table(t).where((F.col("split") == "train") & F.col("label").isNotNull())
    return _parts(rows.withColumn("part", M.holdout_part()), "part")


def label_balance_effect(spark: SparkSession, base: str, setting: M.Setting = FIT_SETTING) -> DataFrame:
    """What it changes to give both labels the same total weight in training."""
    train, holdout = _count_rows(Tables(spark, base))
    counts = dict(train.groupBy("label").count().collect())
    weight = F.lit(1.0)
    for label, n in counts.items():
        weight = F.when(F.col("label") == label, sum(counts.values()) / (len(counts) * n)).otherwise(weight)
    trials = {"as_is": M.Trial(train, holdout, COUNT_FEATURES),
              "balanced": M.Trial(train.withColumn("weight", weight), holdout, COUNT_FEATURES, "weight")}
    return M.trial_metrics(M.compare_trials(trials, setting)).select(
        F.col("trial").alias("method"), "n", "positives", "auc", "accuracy", "recall_true", "recall_false")


def prediction_error_profile(spark: SparkSession, base: str, setting: M.Setting = FIT_SETTING) -> DataFrame:
    """For which movies the classifier fails: holdout accuracy and mean probability by
    decade, genre and catalogue match. A title counts under each of its genres."""
    train, holdout = _count_rows(Tables(spark, base))
    scored = M.compare_trials({"all": M.Trial(train, holdout, COUNT_FEATURES)}, setting, keep=("year", "matched", *genre_flag_names()))
    genres = F.array_compact(F.array(*[F.when(F.col(g) == 1, F.lit(g)) for g in genre_flag_names()]))
    genres = F.when(F.size(genres) > 0, genres).otherwise(F.array(F.lit("none")))
    segment = lambda name, value: F.struct(F.lit(name).alias("segment"), value.cast("string").alias("value"))
    segments = F.concat(F.array(segment("all", F.lit("all")), segment("decade", F.floor(F.col("year") / 10) * 10),
                                segment("matched", F.col("matched"))), F.transform(genres, lambda g: segment("genre", g)))
    return scored.select("label", "probability", "prediction", F.explode(segments).alias("s")).groupBy("s.segment", "s.value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").cast("long").alias("positives"), F.avg("probability").alias("mean_probability"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))


def feature_importance(spark: SparkSession, base: str, setting: M.Setting = FIT_SETTING) -> DataFrame:
    """Each flagship feature's share of the improvement that all splits of all trees
    achieve, for a classifier fitted on every labelled training title."""
    train, _ = flagship_rows(Tables(spark, base))
    model = M.fit_setting(train, setting)
    train.unpersist()
    shares = model.featureImportances.toArray()
    return spark.createDataFrame([(name, float(x)) for name, x in zip(flagship_feature_columns(), shares)],
                                 "feature string, importance double")
