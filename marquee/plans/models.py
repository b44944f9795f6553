"""Classifier jobs: fitting, tuning, scoring, delivery and cross-checks.

Fitting and tuning are Spark ML jobs; feature tables are cached around
fitting because every tree iteration rescans them. Fitted models and
delivered prediction files go under the session's shared folder.
"""

from __future__ import annotations

import hashlib

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.models import training as M
from marquee.operators import catalogue as K, credits as C, impute, titles as T
from marquee.operators.stats import rank_auc
from marquee.plans.credits import edges_of, scores_with_fallback
from marquee.plans.features import (COUNT_FEATURES, build_count_feature_table, build_feature_table,
                                     flagship_feature_columns)
from marquee.plans.titles import resolved_titles, training_fills
from marquee.session import job_dir, path_exists
from marquee.sources.files import read_positional_lines, write_positional_lines
from marquee.sources.tables import SCHEMAS, Tables

#: The single flagship setting fitted by :func:`fit_boosted`.
FIT_SETTING = M.Setting(100, 3, 0.1)


#: Tables that models learn from. New hidden titles change no model.
LEARNED_FROM = tuple(name for name in SCHEMAS if name != "hidden_titles")


def output_dir(spark: SparkSession, base: str, job: str) -> str:
    """Stable folder for one job's outputs on one input folder."""
    return job_dir(spark, base, job)


def with_vector(df: DataFrame, features: list[str]) -> DataFrame:
    M.check_numeric(df, features)
    return M.assembler(features).transform(df)


def scored(model, df: DataFrame) -> DataFrame:
    """Model output with the positive-class probability and a 0/1 prediction
    that is 1 exactly when that probability exceeds 0.5."""
    out = model.transform(df).withColumn("probability", M.positive_probability())
    return out.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def deliver(spark: SparkSession, predictions: DataFrame, folder: str) -> None:
    """Writes the keyed predictions and, per split, headerless True/False
    lines in index order (the positional delivery format, as part files
    concatenated in part order)."""
    predictions.write.mode("overwrite").parquet(f"{folder}/keyed")
    predictions = spark.read.parquet(f"{folder}/keyed")
    for split in ("validation", "test"):
        part = predictions.where(F.col("split") == split).select(
            "index", F.when(F.col("prediction"), "True").otherwise("False").alias("label_text"))
        write_positional_lines(part, f"{folder}/{split}", "index", "label_text")


# ---------------------------------------------------------------- logistic


def logistic_rows(t: Tables) -> DataFrame:
    """Resolved labelled titles with complete year, runtime and votes, with
    first credits and the year as a category."""
    resolved = T.with_year(resolved_titles(t))
    first = C.first_credits(edges_of(t)).withColumnRenamed("movie", "tconst")
    rows = resolved.where(F.col("label").isNotNull()).dropna(subset=["year", "runtimeMinutes", "numVotes"])
    return rows.join(first, "tconst", "left").select(
        "tconst", F.col("label").cast("int").alias("label"), F.col("year").cast("string").alias("year_cat"),
        "first_director", "first_writer", F.col("runtimeMinutes").cast("double").alias("runtimeMinutes"),
        "numVotes")


LOGISTIC_CATEGORICAL = ["year_cat", "first_director", "first_writer"]
LOGISTIC_NUMERIC = ["runtimeMinutes", "numVotes"]


def fit_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Logistic regression fitted on the 80% part, scoring the 20% holdout."""
    rows = M.fit_input(logistic_rows(Tables(spark, base)).withColumn("part", M.holdout_part()))
    model = M.LogisticLearner(LOGISTIC_CATEGORICAL, LOGISTIC_NUMERIC).fit(rows.where("part = 'train'"))
    return scored(model, rows.where("part = 'holdout'")).select("tconst", "label", "probability", "prediction")


def hidden_logistic_rows(t: Tables) -> DataFrame:
    """Hidden titles imputed with training fills, with first credits."""
    fills = training_fills(resolved_titles(t))
    hidden = impute.apply_title_fills(T.with_year(t.hidden_titles), fills)
    first = C.first_credits(edges_of(t)).withColumnRenamed("movie", "tconst")
    return hidden.join(first, "tconst", "left").select(
        "index", "split", "tconst", F.col("year").cast("string").alias("year_cat"),
        "first_director", "first_writer", F.col("runtimeMinutes").cast("double").alias("runtimeMinutes"),
        "numVotes")


def fit_logistic_full(spark: SparkSession, base: str) -> DataFrame:
    """Logistic regression with catalogue certificate and genre, fitted on
    all complete training titles, scoring every hidden title."""
    t = Tables(spark, base)
    winners = K.key_winners(t.catalogue, t.catalogue_files, ["certificate", "genre"])
    rows = T.with_year(T.labelled_and_hidden(resolved_titles(t), t.hidden_titles))
    cat = K.link_titles(rows, winners, ["certificate", "genre"]).select(
        "split", "tconst", "index", F.col("certificate").alias("cat_certificate"),
        F.col("genre").alias("cat_genre"))
    train = logistic_rows(t).join(cat.where("split = 'train'").drop("split", "index"), "tconst", "left")
    hidden = hidden_logistic_rows(t).join(cat.where("split <> 'train'").drop("split", "tconst"),
                                          "index", "left")
    pipe = M.LogisticLearner(LOGISTIC_CATEGORICAL + ["cat_certificate", "cat_genre"], LOGISTIC_NUMERIC)
    model = pipe.fit(M.fit_input(train))
    out = scored(model, hidden)
    return out.select("index", "split", "tconst", "probability", (F.col("prediction") == 1).alias("prediction"))


def logistic_rating_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Logistic pipeline: holdout AUC and accuracy, then predictions for
    every hidden title, delivered per split."""
    t = Tables(spark, base)
    rows = M.fit_input(logistic_rows(t).withColumn("part", M.holdout_part()))
    model = M.LogisticLearner(LOGISTIC_CATEGORICAL, LOGISTIC_NUMERIC).fit(rows.where("part = 'train'"))
    holdout = scored(model, rows.where("part = 'holdout'"))
    report = rank_auc(holdout, "label", "probability").select(
        F.lit("auc").alias("metric"), F.col("auc").alias("value"), "n").unionByName(
        holdout.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("value"),
                    F.count(F.lit(1)).alias("n")).select(F.lit("accuracy").alias("metric"), "value", "n"))
    folder = output_dir(spark, base, "logistic_rating_classifier")
    report.write.mode("overwrite").parquet(f"{folder}/holdout_report")
    preds = scored(model, hidden_logistic_rows(t)).select(
        "index", "split", "tconst", (F.col("prediction") == 1).alias("prediction"))
    deliver(spark, preds, folder)
    return spark.read.parquet(f"{folder}/keyed")


# ---------------------------------------------------------------- forest


def fit_forest(spark: SparkSession, base: str) -> DataFrame:
    """Ten-tree forest on the label-free features, 70/30 split. Categorical
    slots come from all training rows and the class index from all labelled
    ones; predictions are decoded with that same index."""
    table = build_count_feature_table(Tables(spark, base))
    training = table.where(F.col("split") == "train")
    labelled = training.where(F.col("label").isNotNull()).select(
        "tconst", *COUNT_FEATURES, F.when(F.col("label") == 1, "True").otherwise("False").alias("label_text"),
        M.holdout_part(holdout=0.3).alias("part"))
    labelled = M.fit_input(labelled)
    pipeline = M.forest_pipeline(COUNT_FEATURES, label_rows=labelled, slot_rows=training)
    model = pipeline.fit(labelled.where("part = 'train'"))
    out = M.decode_labels(model, model.transform(labelled.where("part = 'holdout'")))
    return out.select("tconst", (F.col("label_text") == "True").alias("label"),
                      (F.col("predicted_text") == "True").alias("predicted_label"))


# ---------------------------------------------------------------- boosted


def flagship_vectors(t: Tables) -> DataFrame:
    return with_vector(build_feature_table(t), flagship_feature_columns())


def labelled(rows: DataFrame) -> DataFrame:
    return rows.where((F.col("split") == "train") & F.col("label").isNotNull())


def flagship_rows(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(labelled training rows, hidden rows) of the flagship table, with the
    feature vector, the first cached."""
    vec = flagship_vectors(t)
    return M.fit_input(labelled(vec)), vec.where(F.col("split") != "train")


def fit_boosted(spark: SparkSession, base: str) -> DataFrame:
    """One flagship setting fitted on the 80% part, scoring the holdout."""
    train, _ = flagship_rows(Tables(spark, base))
    parts = train.withColumn("part", M.holdout_part())
    model = M.fit_setting(parts.where("part = 'train'"), FIT_SETTING)
    return scored(model, parts.where("part = 'holdout'")).select("tconst", "label", "probability", "prediction")


def batch_predict(spark: SparkSession, base: str) -> DataFrame:
    """Every hidden title scored by the flagship model of :func:`fit_boosted`."""
    train, hidden = flagship_rows(Tables(spark, base))
    model = M.fit_setting(train.where(M.holdout_part() == "train"), FIT_SETTING)
    out = scored(model, hidden)
    return out.select("index", "split", "tconst", "probability",
                      M.label_text(F.col("prediction")).alias("label_text"))


def settings_frame(spark: SparkSession, results, metric: str) -> DataFrame:
    chosen = M.choose(results)
    rows = [(s.trees, s.depth, float(s.step), float(m), s == chosen) for s, m in results]
    return spark.createDataFrame(rows, f"trees int, depth int, step double, {metric} double, chosen boolean")


def search_name(name: str, settings, *extra) -> str:
    """Folder name of a search: its name plus a digest of its grid."""
    digest = hashlib.sha1(repr((settings, extra)).encode()).hexdigest()[:10]
    return f"{name}-{digest}"


def saved_search(spark: SparkSession, base: str, name: str, metric: str, run):
    """A grid search's per-setting results and refit model, saved under the
    job folder of the tables that it learns from. An earlier run's results are
    reused when these are unchanged (the folder is keyed by their fingerprint); the
    results are written last and mark the search complete."""
    folder = job_dir(spark, base, name, LEARNED_FROM)
    if not path_exists(spark, f"{folder}/tuning/_SUCCESS"):
        results, model = run()
        model.write().overwrite().save(f"{folder}/model")
        settings_frame(spark, results, metric).write.mode("overwrite").parquet(f"{folder}/tuning")
    return spark.read.parquet(f"{folder}/tuning"), GBTClassificationModel.load(f"{folder}/model")


def tune_flagship(spark: SparkSession, base: str) -> tuple[DataFrame, GBTClassificationModel]:
    """Validation-split search of the flagship grid and refit of the best
    setting on all labelled training rows: (results, model). Features are built only
    when there is no saved search."""

    def run():
        train = M.fit_input(labelled(flagship_vectors(Tables(spark, base))))
        parts = train.withColumn("part", M.holdout_part())
        results = M.tune_on_split(parts.where("part = 'train'"), parts.where("part = 'holdout'"),
                                  M.grid(*M.FLAGSHIP_GRID))
        model = M.boosted(M.choose(results)).fit(train)
        train.unpersist()
        return results, model

    return saved_search(spark, base, search_name("flagship_search", M.grid(*M.FLAGSHIP_GRID)), "val_auc", run)


def tune_validation_split(spark: SparkSession, base: str) -> DataFrame:
    """The 27 flagship settings by validation AUC; the best is refit and saved."""
    return tune_flagship(spark, base)[0]


def boosted_rating_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Flagship pipeline: features, tuning, refit and ordered delivery of one
    True/False prediction per hidden title."""
    results, model = tune_flagship(spark, base)
    hidden = flagship_vectors(Tables(spark, base)).where(F.col("split") != "train")
    folder = output_dir(spark, base, "boosted_rating_classifier")
    results.write.mode("overwrite").parquet(f"{folder}/tuning")
    preds = scored(model, hidden).select("index", "split", "tconst",
                                         (F.col("prediction") == 1).alias("prediction"))
    deliver(spark, preds, folder)
    return spark.read.parquet(f"{folder}/keyed")


def boosted_holdout_report(spark: SparkSession, base: str) -> DataFrame:
    """Tune on year, runtime and votes inside the 80% part, refit there and
    report AUC and accuracy on the 20% holdout."""
    t = Tables(spark, base)
    resolved = T.with_year(resolved_titles(t)).where(F.col("label").isNotNull()).select(
        "tconst", F.col("label").cast("int").alias("label"), "year", "runtimeMinutes", "numVotes",
        M.holdout_part().alias("part"))
    outer = resolved.where("part = 'train'")
    fills = impute.fit_title_fills(outer)
    feats = ["year", "runtimeMinutes", "numVotes"]
    data = with_vector(impute.apply_title_fills(resolved, fills), feats)
    outer = M.fit_input(data.where("part = 'train'").withColumn("inner", M.holdout_part(seed=M.SPLIT_SEED + 1)))
    results = M.tune_on_split(outer.where("inner = 'train'"), outer.where("inner = 'holdout'"),
                              M.grid(*M.FLAGSHIP_GRID))
    model = M.boosted(M.choose(results)).fit(outer)
    holdout = scored(model, data.where("part = 'holdout'"))
    auc = rank_auc(holdout, "label", "probability").select(
        F.lit("auc").alias("metric"), F.col("auc").alias("value"), "n")
    acc = holdout.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("value"),
                      F.count(F.lit(1)).alias("n")).select(F.lit("accuracy").alias("metric"), "value", "n")
    return auc.unionByName(acc)


# ---------------------------------------------------------------- cross-validated


def score_features(t: Tables) -> tuple[DataFrame, list[str]]:
    """Year, runtime, votes and credit scores for all titles (scores from
    training labels only)."""
    fills = training_fills(resolved_titles(t))
    rows = impute.apply_title_fills(T.with_year(T.labelled_and_hidden(resolved_titles(t), t.hidden_titles)), fills)
    scores = scores_with_fallback(t, jitter=False)
    out = rows.join(scores, "tconst", "left").select(
        "split", "index", "tconst", F.col("label").cast("int").alias("label"), "year", "runtimeMinutes",
        "numVotes", "director_score", "writer_score", "num_directors", "num_writers")
    return out, ["year", "runtimeMinutes", "numVotes"]


def cv_search(spark: SparkSession, base: str, vec: DataFrame, settings, search: str, folds: int = 10):
    """k-fold search on the labelled training rows of ``vec``, saved as
    ``search`` (shared by jobs that run the same search)."""
    train = vec.where((F.col("split") == "train") & F.col("label").isNotNull())
    return saved_search(spark, base, search_name(search, settings, folds), "mean_accuracy",
                        lambda: M.tune_cross_validated(train, settings, folds))


def cv_classifier(spark: SparkSession, base: str, table: DataFrame, features: list[str], settings,
                  job: str, search: str, folds: int = 10) -> tuple[DataFrame, str]:
    vec = with_vector(table, features)
    results, model = cv_search(spark, base, vec, settings, search, folds)
    folder = output_dir(spark, base, job)
    results.write.mode("overwrite").parquet(f"{folder}/tuning")
    preds = scored(model, vec.where(F.col("split") != "train")).select(
        "index", "split", "tconst", (F.col("prediction") == 1).alias("prediction"))
    deliver(spark, preds, folder)
    return spark.read.parquet(f"{folder}/keyed"), folder


def credit_score_classifier_cv(spark: SparkSession, base: str) -> DataFrame:
    """Boosted trees on title numbers and credit scores, 10-fold search."""
    table, base_feats = score_features(Tables(spark, base))
    out, _ = cv_classifier(spark, base, table, base_feats + ["director_score", "writer_score"],
                           M.grid(*M.CREDIT_CV_GRID), "credit_score_classifier_cv", "credit_score_search")
    return out


def credit_count_classifier_cv(spark: SparkSession, base: str) -> DataFrame:
    """Boosted trees on title numbers and credit counts, 10-fold search."""
    table, base_feats = score_features(Tables(spark, base))
    out, _ = cv_classifier(spark, base, table, base_feats + ["num_directors", "num_writers"],
                           M.grid(*M.CREDIT_CV_GRID), "credit_count_classifier_cv", "credit_count_search")
    return out


def catalogue_classifier_cv(spark: SparkSession, base: str) -> DataFrame:
    """Boosted trees on the label-free features, 60 settings by 10 folds;
    also records agreement with the flagship delivery."""
    t = Tables(spark, base)
    out, folder = cv_classifier(spark, base, build_count_feature_table(t), COUNT_FEATURES,
                                M.grid(*M.CATALOGUE_CV_GRID), "catalogue_classifier_cv",
                                "count_feature_search")
    flagship = delivered(spark, base, "boosted_rating_classifier")
    compare_deliveries(spark, t.hidden_titles, flagship, folder).write.mode("overwrite").parquet(
        f"{folder}/agreement")
    return out


def tune_cross_validation(spark: SparkSession, base: str) -> DataFrame:
    """The 60-setting grid by 10-fold accuracy on the label-free features;
    the best setting is refit on all training rows and saved."""
    t = Tables(spark, base)
    vec = with_vector(build_count_feature_table(t), COUNT_FEATURES)
    results, _ = cv_search(spark, base, vec, M.grid(*M.CATALOGUE_CV_GRID), "count_feature_search")
    return results


# ---------------------------------------------------------------- cross-check


def delivered(spark: SparkSession, base: str, job: str) -> str:
    """Folder of a job's delivered prediction files, producing them first
    when this input folder has none yet."""
    folder = output_dir(spark, base, job)
    if not all(path_exists(spark, f"{folder}/{split}/_SUCCESS") for split in ("validation", "test")):
        {"boosted_rating_classifier": boosted_rating_classifier,
         "catalogue_classifier_cv": catalogue_classifier_cv}[job](spark, base)
    return folder


def compare_deliveries(spark: SparkSession, hidden: DataFrame, folder_a: str, folder_b: str) -> DataFrame:
    """Per split: rows, share of lines where both files agree (missing lines
    never agree) and true counts of each file, matching line i to the hidden
    row with the i-th smallest index of that split."""
    from marquee.operators.stats import running_sum_before

    h = hidden.select("split", "index", F.lit(1).alias("one"))
    pos = running_sum_before(h, ["split"], "index", "one", "before").select(
        "split", (F.col("before") + 1).alias("position"))
    parts = []
    for split in ("validation", "test"):
        a = read_positional_lines(spark, f"{folder_a}/{split}", "a")
        b = read_positional_lines(spark, f"{folder_b}/{split}", "b")
        parts.append(pos.where(F.col("split") == split).join(a, "position", "left").join(b, "position", "left"))
    rows = parts[0].unionByName(parts[1])
    return rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.coalesce((F.col("a") == F.col("b")).cast("double"), F.lit(0.0))).alias("agree"),
        F.count_if(F.col("a") == "True").alias("positives_a"),
        F.count_if(F.col("b") == "True").alias("positives_b"))


def prediction_crosscheck(spark: SparkSession, base: str) -> DataFrame:
    """Agreement per split between the flagship and catalogue deliveries."""
    a = delivered(spark, base, "boosted_rating_classifier")
    b = delivered(spark, base, "catalogue_classifier_cv")
    return compare_deliveries(spark, Tables(spark, base).hidden_titles, a, b)
