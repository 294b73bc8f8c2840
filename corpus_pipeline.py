"""Turn the documents table into a token corpus, one stage after another.

Each stage reads what the one before it wrote, keeps the columns of documents, and
works on all rows it is given. The last stage returns token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from topicflow.llm import bpe, mixing, pii, quality, simhash
from topicflow.llm.queries import SURROGATE_KEY, vocabulary_path
from topicflow.session import fresh_location, read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or far from what is usual in their source."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group whose fingerprints are at most 4 bits apart."""
    return simhash.keep_one(docs, shingle=4, max_bits=4)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    return pii.pseudonymize(docs, SURROGATE_KEY, entities_column=None)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return mixing.apply_mix(docs, weights=(5, 2, 1), max_repeats=3)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return bpe.encode_documents(docs, vocabulary_path())


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", apply_quality_rules),
    ("near_copies", drop_near_copies),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each but the last is written to the shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        location = fresh_location(spark, name)
        stage(spark, docs, tables_dir).write.parquet(location)
        docs = spark.read.parquet(location)
    return STAGES[-1][1](spark, docs, tables_dir)
