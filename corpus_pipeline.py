"""From raw documents to token ids: language, repeated lines, near copies, benchmark passages, encoding."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm import bpe, decontaminate, jaccard, language, line_dedup
from geoweave.operators.sizing import materialize
from geoweave.sources.tables import read_table

#: A best guess among several languages below this is no identification.
LEAST_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; fill in missing language labels."""
    model = language.train(docs, "doc_id", "text", "lang")
    found = docs.withColumn("__found", language.predicted("text", model))
    kept = found.where((F.col("__found.lang") != language.UNKNOWN) & (F.col("__found.score") >= LEAST_LANGUAGE_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", "__found.lang")).select(docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line's first occurrence; documents left without any text go."""
    cleaned = line_dedup.drop_repeated_lines(docs, "doc_id", "text")
    cleaned = cleaned.where(F.trim("text") != "").withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies: five-word shingles, similarity of at least 0.8."""
    groups = jaccard.jaccard_groups(docs, "doc_id", "text", size=5, percent=80)
    copies = materialize(groups.where("component <> id").select(F.col("id").alias("doc_id")))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_benchmark(docs, "text", read_table(spark, sf_dir, "benchmark"), "item_id", "text")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    ids = bpe.encode(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    return ids.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("line_dedup", new_lines),
    ("near_copies", one_of_each),
    ("decontamination", no_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written to the shared checkpoint folder before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
