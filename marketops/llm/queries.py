"""The corpus jobs over a data folder: each reads its whole table and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketops.llm import (bpe, decontaminate, exact_dedup, html_text, jaccard_join, lm_score, secret_scan, token_files,
                           toxicity, warc)
from marketops.llm import token_counts as counting
from marketops.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the smallest document with an equal text and whether it stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its number of word shingles and its component of near duplicates."""
    return jaccard_join.similar_documents(_table(spark, data_dir, "documents"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its number of byte-level BPE tokens and digests of the ids and the decoded text."""
    return bpe.encoding_digests(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the written token files."""
    return token_files.stored_tokens(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"),
                                     scratch_path(spark, "token-files"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and word-based BPE tokens of every document, and whether it exceeds the token limit."""
    return counting.token_counts(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a grammar learned from the labels that are not held out."""
    return toxicity.toxicity_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and other secrets."""
    return secret_scan.secret_report(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page's record in the written archives."""
    return warc.archived_pages(_table(spark, data_dir, "pages"), scratch_path(spark, "archives"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of benchmark items."""
    return decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is, by an attention model and by word frequencies of the training documents."""
    return lm_score.score_documents(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"))
