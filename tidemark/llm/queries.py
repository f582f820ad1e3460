"""The operators applied to whole tables of a folder: documents, labels, embeddings and benchmark items."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import (lines, mixing, neighbours, pii, quality, ranking, repeats, simhash, tokens, topk, toxicity,
                          whitening)


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    return tokens.token_round_trip(_table(spark, sf_dir, "documents"), tokenizer_file())


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_quality(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def top_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact best matches of every twentieth embedding."""
    return topk.top_matches(_table(spark, sf_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_documents(_table(spark, sf_dir, "documents"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    return repeats.repeated_passages_removed(_table(spark, sf_dir, "documents"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix of sources takes from every document."""
    return mixing.mixture(_table(spark, sf_dir, "documents"))


def repeated_lines_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without lines that repeat a run of lines seen before."""
    return lines.repeated_lines_removed(_table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nearest embeddings of every twentieth one."""
    return neighbours.nearest_embeddings(_table(spark, sf_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the directions of largest variance, scaled to unit variance."""
    return whitening.whitened_embeddings(_table(spark, sf_dir, "embeddings"))


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return pii.personal_data_report(_table(spark, sf_dir, "documents"))


def documents_for_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranking.rank_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
