"""Held-out accuracy of the learned scores on made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from marquee.llm import bpe, inputs
from marquee.llm.language import LanguageModel, learn_pieces
from marquee.llm.quality import quality_model, quality_score
from marquee.llm.toxicity import toxicity_model, toxicity_score

PLAIN = "the of and to in that is was for with as on by at from this have river stone paper light garden letter window".split()
RUDE = ["blorgh", "zwackle", "fnurb"]  # made-up insults
ODD = [None, "", "\n", "🤷", "x" * 100_000]


def texts(n, marks, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words, marked = rng.choices(PLAIN, k=rng.randrange(20, 60)), int(rng.random() < 0.3)
        for _ in range(4 * marked):
            words.insert(rng.randrange(len(words)), rng.choice(marks))
        rows.append((i, " ".join(words), marked))
    return rows


def check(spark, rows, model_of, score_of, positive):
    table = spark.createDataFrame(rows + [(10_000 + i, t, None) for i, t in enumerate(ODD)], "id long, text string, label int")
    held_out = inputs.fold("id", 3) == 1
    labels = inputs.clear_labels(table.where(~held_out), "id", "label").withColumn("label", F.abs(F.col("label") - (1 - positive)))
    model = model_of(table.where(~held_out).select("id", "text"), labels)
    scores = table.select("label", held_out.alias("held"), score_of(F.col("text"), model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scores)
    held = [(r.score >= 0.5) == (r.label == positive) for r in scores if r.held and r.label is not None]
    assert sum(held) / len(held) > 0.97
    none = model_of(table.select("id", "text"), labels.where("false"))
    assert {r[0] for r in table.select(score_of(F.col("text"), none)).collect()} == {0.5}


def test_quality(spark):
    check(spark, texts(1500, ["%%%", "$$$"], 1), quality_model, quality_score, positive=0)


def test_toxicity(spark):
    check(spark, texts(1500, RUDE, 2), toxicity_model, toxicity_score, positive=1)


def test_language(spark):
    rng = random.Random(3)
    letters = {"aa": "abcdeio", "bb": "abxyzuö"}
    rows = [(i, " ".join("".join(rng.choices(letters[lang], k=rng.randrange(2, 9))) for _ in range(12)), lang)
            for i in range(200) for lang in [rng.choice(["aa", "bb"])]]
    rows += [(1000, None, "aa"), (1001, "12 -- !", "bb"), (1002, "abc " * 20_000, None), (1003, "ж" * 5000, None)]
    table = spark.createDataFrame(rows, "id long, text string, lang string")
    model = LanguageModel.learn(table.where("id % 2 = 0"), bpe.vocabulary(bpe.read_vocabulary()).pieces())
    found = {r.id: r.p for r in table.select("id", model.predict(F.col("text")).alias("p")).collect()}
    held = [found[i].lang == lang for i, _, lang in rows if i < 1000 and i % 2]
    assert sum(held) / len(held) > 0.97
    assert found[1000] == found[1001] == ("und", 0.0)
    assert found[1003].lang in ("aa", "bb") and 0 <= found[1003].score <= 1
    assert LanguageModel.learn(table.where("false"), []).languages == []


def test_piece_probabilities_count_all_segmentations():
    p = learn_pieces({b"ab": 3}, {b"a": 0, b"b": 1, b"ab": 2}, rounds=1, least=0.0)
    # With equal pieces, "ab" is one piece with weight 1/3 and two with 1/9.
    assert p == pytest.approx([0.2, 0.2, 0.6])


def test_sample_is_bounded_and_repeatable(spark):
    rows = spark.range(20_000).selectExpr("id", "cast(id % 10 = 0 as int) label")
    one, two = (inputs.sample_per_class(r, "id", "label", 500) for r in (rows, rows.repartition(7)))
    counts = dict(map(tuple, one.groupBy("label").count().collect()))
    assert all(400 < n < 600 for n in counts.values())
    assert one.exceptAll(two).count() == 0
