"""Prepares a document corpus for training, stage by stage.

Each stage takes the documents that the one before left, and is written
before the next one starts, so a stopped run loses one stage at most.
``run`` gives the token ids of what remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amity.llm import byte_bpe, decontamination, line_dedup, quality_rules, simhash
from amity.llm.queries import tokenizer_file
from amity.llm.staging import stage


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_good_documents(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that stand earlier in the corpus."""
    return line_dedup.remove_repeated_runs(docs, min_words=50)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=2)


def benchmark_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, token_ids) of each document."""
    return byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality rules", quality),
    ("repeated lines", repeated_lines),
    ("near duplicates", near_duplicates),
    ("benchmark questions", benchmark_questions),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
