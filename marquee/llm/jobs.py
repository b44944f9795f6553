"""Corpus jobs over a folder of tables, each a function ``(spark, folder)``.

They apply the operators of this package to whole tables with the settings
meant for production and return one row per document, conversation or vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (bpe, hard_negatives, inputs, jaccard, language, lines, manifest, mixture, near_vectors, quality, search,
                         token_counts, toxicity)

#: Documents that score at least this are toxic.
TOXIC_FROM = 0.3
#: Tokens of a training context.
CONTEXT = 1024


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token count, digest of the token ids and digest of the text decoded from
    them, for every document. A missing text counts as empty."""
    codec = bpe.BytePairCodec(spark)
    ids = inputs.read(spark, base, "documents").select(
        "doc_id", codec.encode(F.coalesce("text", F.lit(""))).alias("token_ids"))
    decoded = ids.withColumn("decoded", codec.decode(F.col("token_ids")))
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def score_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, 0 to 1, by a model of the labelled ones.
    Documents of fold 1 of 3 are held out from learning."""
    texts = _texts(spark, base)
    held_out = inputs.fold("id", 3) == 1
    labels = read_labels(spark, base, "quality").where(~held_out)
    model = quality.quality_model(texts, labels)
    return _scored(texts, held_out, quality.quality_score(F.col("text"), model), 0.5)


def score_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, 0 to 1, by a model of confirmed toxic
    documents and unlabelled text. Fold 2 of 4 is held out from learning."""
    texts = _texts(spark, base)
    held_out = inputs.fold("id", 4) == 2
    model = toxicity.toxicity_model(texts.where(~held_out), read_labels(spark, base, "toxic").where(~held_out))
    return _scored(texts, held_out, toxicity.toxicity_score(F.col("text"), model), TOXIC_FROM)


def identify_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document. Fold 1 of 3 is held out from learning."""
    documents = inputs.read(spark, base, "documents").select(F.col("doc_id").alias("id"), "text", "lang")
    held_out = inputs.fold("id", 3) == 1
    model = language.LanguageModel.learn(documents.where(~held_out), bpe.vocabulary(bpe.read_vocabulary()).pieces())
    found = documents.select("id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select(F.col("id").alias("doc_id"), "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def _texts(spark: SparkSession, base: str) -> DataFrame:
    return inputs.read(spark, base, "documents").select(F.col("doc_id").alias("id"), "text")


def read_labels(spark: SparkSession, base: str, label: str) -> DataFrame:
    labels = inputs.read(spark, base, "labels").select(F.col("doc_id").alias("id"), F.col(label).alias("label"))
    return inputs.clear_labels(labels, "id", "label")


def _scored(texts: DataFrame, held_out: Column, score: Column, from_score: float) -> DataFrame:
    scored = texts.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= from_score).cast("int"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five vectors with the highest inner products for every vector whose
    id is divisible by 50, on components in steps of 1/256."""
    rows = inputs.read(spark, base, "embeddings").select(F.col("vec_id").alias("id"), _in_steps("embedding").alias("vector"))
    found = search.top_k(rows.where("id % 50 = 0"), rows, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def mine_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every vector whose id is divisible by 50: for each of its
    five nearest vectors of the same label, three of other labels that score 50 to 95
    per cent as high, on components in steps of 1/256."""
    rows = embeddings.select(F.col("vec_id").alias("id"), "label", _in_steps("embedding").alias("vector"))
    return hard_negatives.hard_negatives(rows, rows.where("id % 50 = 0"))


def _in_steps(vector: str) -> Column:
    return F.transform(vector, lambda x: _steps(x.cast("double")))


def _steps(x: Column) -> Column:
    """floor(256 * x) as a double; what isn't finite stays so."""
    scaled = x * 256
    part = scaled % 1
    whole = scaled - part
    return F.when(part < 0, whole - 1).otherwise(whole)


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Vectors of equal label with a cosine of at least 0.98, as groups; the
    vector with the smallest id of each group is kept."""
    rows = inputs.read(spark, base, "embeddings").select(
        F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    found = near_vectors.near_duplicates(rows, least=0.98)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """Documents mixed by domain, language and source: one row per document and
    epoch in which it is used, with its estimated tokens."""
    documents = inputs.read(spark, base, "documents").select(
        "doc_id", "lang", "source", mixture.token_estimate(F.col("text")).alias("n_tokens"))
    return mixture.mix(documents, source_tree(), "doc_id", F.col("n_tokens"))


def source_tree() -> dict[str, Column]:
    """Levels of the mixture. Sources are numbered within a family, such as
    web1 and web12; the name with all but the first digit cut off is the domain."""
    return {"domain": F.regexp_extract("source", r"^(\D*\d?)", 1), "lang": F.col("lang"), "source": F.col("source")}


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents whose sets of three-word shingles are at least 90 % alike, as
    groups named by their smallest id."""
    found = jaccard.similar_documents(_texts(spark, base), width=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def deduplicate_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that occur before it in the corpus."""
    return lines.drop_repeated_lines(_texts(spark, base)).select(
        F.col("id").alias("doc_id"), "text", F.col("lines").alias("n_lines"), F.col("removed").alias("n_removed"))


def verify_documents(documents: DataFrame, found_text: str = "found_text") -> DataFrame:
    """Checks documents against a manifest of them, with one part per language.

    The column ``found_text`` has each text as it is now. ``verified`` tells
    whether it is still the one that the manifest, made from ``text``, records."""
    row = lambda text: manifest.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))
    rows = documents.select(F.col("lang").alias("part"), F.col("doc_id").alias("id"), row("text").alias("leaf"),
                            row(found_text).alias("found"))
    return manifest.prove(rows).select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root",
                                       (F.col("folded_root") == F.col("root")).alias("verified"))


def count_document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context."""
    return token_counts.count_tokens(_texts(spark, base)).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT).alias("over_limit"))
