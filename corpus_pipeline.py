"""A training corpus from raw documents: five stages, each over all that the one before kept.

A stage takes the session, the documents and the folder of the other tables.  All stages but
the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.contamination import find_benchmark_passages
from obsflow.llm.language import UNKNOWN, has_letter, learn_languages
from obsflow.llm.simhash import keep_one_of_each
from obsflow.llm.storage import saved
from obsflow.llm.substrings import remove_repeated_passages
from obsflow.llm.tokens import encode_documents


def with_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language: those without a letter.  Without labels to learn
    languages from, all others are kept too."""
    model = learn_languages(docs)
    if not model.languages:
        return docs.filter(has_letter(F.col("text")))
    judged = docs.withColumn("_found", model.predict(F.col("text")))
    return judged.filter(F.col("_found.language") != UNKNOWN).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that repeat; drop documents of which nothing is left.  Others stay as written."""
    cut = remove_repeated_passages(docs).filter("n_removed < n_words or n_words = 0")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).filter("n_hit = 0").select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    return encode_documents(docs).select(
        "doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
        (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias("decodes"))


STAGES = [
    ("language", with_a_language),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("benchmark_passages", without_benchmark_passages),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
