"""Prepares a table of documents for training, stage by stage.

Each stage takes what the one before it left. Between stages the table is
written as Parquet and read again, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasemill.llm import bpe, decontamination, ngram_join, personal_data, quality_rules
from phrasemill.sources.tables import read_table
from phrasemill.sources.workspace import materialize, run_folder


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality_rules.keep_good(docs, read_table(spark, data_dir, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return ngram_join.keep_one_of_each_group(docs)


def benchmark_free(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that share a passage with the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def personal_data_redacted(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return personal_data.redact(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the token ids of each text."""
    return bpe.with_tokens(docs)


STAGES = [
    ("quality_rules", good_quality),
    ("near_copies", near_copies),
    ("benchmark_overlap", benchmark_free),
    ("personal_data", personal_data_redacted),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
