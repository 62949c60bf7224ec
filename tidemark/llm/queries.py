"""Corpus jobs over a folder of Parquet tables: each applies one operator to the whole ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, language, language_model, packing, passage_dedup, personal_data, quality, simhash, token_alignment, toxicity, vector_dedup
from tidemark.llm.rows import bucket_of
from tidemark.llm.training import labelled_texts


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def tokenizer_json(path: str | None = None) -> str:
    """A tokenizer file's content; by default that of the word tokenizer in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document under the language model and under single-token counts.

    The model learns from six of seven documents; ``held_out`` marks the others.
    """
    held_out = bucket_of("doc_id", 7) == 2
    model, corpus = language_model.train(_table(spark, base, "documents"), ~held_out)
    scores = language_model.score(model, corpus, "training")
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(_table(spark, base, "documents"), shingle_words=4, max_bits=4)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language, from profiles of three in four documents; ``held_out`` marks the others."""
    docs = _table(spark, base, "documents")
    held_out = bucket_of("doc_id", 4) == 2
    profiles = language.learn_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its repeated lines and passages taken out."""
    found = passage_dedup.without_repeats(_table(spark, base, "documents"))
    return found.select("doc_id", "text", "dropped_lines")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where every document's pieces lie in sequences of 4,096 tokens."""
    return packing.pack(packing.token_pieces(_table(spark, base, "documents"), tokenizer_json()))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality, learned from labels of four in five documents; ``held_out`` marks the others."""
    docs, labels = _table(spark, base, "documents"), _table(spark, base, "labels")
    held_out = bucket_of("doc_id", 5) == 0
    model = quality.train(labelled_texts(docs, labels.where(~held_out), "quality"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.CUTOFF).cast("int"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item that a document repeats."""
    return decontaminate.contaminated(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the exact patterns find, and all spans."""
    docs = _table(spark, base, "documents")
    found = docs.select("doc_id", personal_data.find_personal_data(F.col("text"), personal_data.learn_field(docs)).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("found.exact", lambda s: s["kind"] == kind)).cast("long")
    counts = [number(k).alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("found.exact")), 256).alias("base_sha256"), listed(F.col("found.spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity, learned from labels of three in four documents; ``held_out`` marks the others."""
    docs, labels = _table(spark, base, "documents"), _table(spark, base, "labels")
    held_out = bucket_of("doc_id", 4) == 2
    model = toxicity.train(labelled_texts(docs, labels.where(~held_out), "toxic"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.CUTOFF).cast("int"))


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer overlap in every document."""
    return token_alignment.align_tokenizers(_table(spark, base, "documents"))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding's near-duplicate links and group within its label."""
    return vector_dedup.near_duplicate_vectors(_table(spark, base, "embeddings"), cosine=0.93)
