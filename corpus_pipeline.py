"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes ``(spark, docs, base)``, where
``base`` is the folder of the input tables, and works on all that the step
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, packing, passage_dedup, quality, simhash
from tidemark.llm.queries import tokenizer_json
from tidemark.llm.training import labelled_texts
from tidemark.session import checkpoint_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.train(labelled_texts(docs, spark.read.parquet(f"{base}/labels.parquet"), "quality"))
    return docs.where(quality.quality_score(F.col("text"), model) >= quality.CUTOFF)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take out lines and passages that repeat an earlier one; documents of which nothing is left go."""
    found = passage_dedup.without_repeats(docs).where("dropped_lines = 0 OR trim(text) <> ''")
    found = found.select(*docs.columns)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else found


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_first_of_groups(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return decontaminate.without_contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Place the documents' tokens in sequences of 4,096."""
    return packing.pack(packing.token_pieces(docs, tokenizer_json()))


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table. Each stage's result is written to the shared checkpoint folder and read back."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
