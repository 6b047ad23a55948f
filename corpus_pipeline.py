"""Turns raw documents into token sequences for training, in five stages.

Each stage takes the documents that the one before it kept, as a table of its own
in the shared work folder, so a stage can be looked at, repeated or replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, languages, line_dedup, similar_documents, tokenizer
from tidemark.llm.common import send_few_texts, stored, table, with_ids

#: A document's language must hold at least this share of its words.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters or without a prevailing language."""
    send_few_texts(spark)
    found = languages.label(docs, languages.fit(docs))
    out = found.where((F.col("lang_pred") == languages.UNKNOWN) | (F.col("score") < LEAST_SCORE))
    return with_ids(docs, out, "left_anti").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that came before; drops documents of which nothing is left."""
    cleaned = line_dedup.dedup_lines(docs, count_as="lines_taken_out")
    left = cleaned.where("coalesce(lines_taken_out, 0) = 0 or text rlike '\\\\S'")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of similar ones."""
    send_few_texts(spark)
    others = similar_documents.similarity_groups(docs, size=5, percent=80).where("doc_id != component_id")
    return with_ids(docs, others, "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat the benchmark."""
    send_few_texts(spark)
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark")).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token numbers of every document, with digests of them and of the text they decode to."""
    send_few_texts(spark)
    return tokenizer.token_digests(docs, tokenizer.default_ranks(), keep_tokens=True)


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("similar_documents", keep_one_of_similar),
    ("decontamination", drop_benchmark_copies),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
