"""Prepare a document corpus for training: filter, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with the columns of ``docs``; the last stage returns the encoded documents.
Stages are written as Parquet and read again, so each one starts from a table
that every executor can reach.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketops.llm import bpe, decontaminate, exact_dedup, jaccard_join, toxicity
from marketops.session import scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the clause grammar, learned from the labels table, scores as toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every text."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return jaccard_join.one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark table."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids and decoded text of the documents that are left, with the number of ids and digests of both."""
    return bpe.encoded_with_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_exact_copies),
    ("near duplicates", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir`` and return the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
