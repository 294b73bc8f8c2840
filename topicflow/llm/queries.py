"""Jobs that apply the operators to whole tables.

Each takes a session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm import audit, bpe, mixing, pii, repeats, simhash, token_counts, toxicity, vectors
from topicflow.llm.storage import settled
from topicflow.session import read_table

#: The vocabulary that token budgets are stated in.
VOCABULARY = "word_bpe_49k.json"
#: Tokens that fit into one training sequence.
SEQUENCE_TOKENS = 2048

#: Decides the surrogates of tables without personal data of real people; set your own elsewhere.
SURROGATE_KEY = "topicflow"


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether it is too long for one training sequence."""
    docs = read_table(spark, tables_dir, "documents").select(
        F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")).alias("doc"), "text"
    )
    counted = token_counts.count_tokens(docs, vocabulary_path(), id_column="doc")
    return counted.select("doc.doc_id", "doc.n_bytes", "n_tokens", (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))


def encode_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode_documents(bpe.encode_documents(docs, vocabulary_path()), vocabulary_path())
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def group_near_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are at most 4 bits apart."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def group_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors of one label that reach each other over cosines of 0.93 or more."""
    found = vectors.near_duplicates(read_table(spark, tables_dir, "embeddings"), threshold=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, with its source's target."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix(docs, weights=(5, 2, 1), max_repeats=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled ones outside a held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    lexicon = toxicity.learn_lexicon(docs, labels.where(~held_out))
    scored = toxicity.score_texts(docs, lexicon)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.CUTOFF).cast("int").alias("predicted")
    )


def replace_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates for personal data, and what was replaced where."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pii.pseudonymize(docs, SURROGATE_KEY)


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    cut = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, in every order."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return audit.audit_steps(audit.count_failures(docs, read_table(spark, tables_dir, "labels")))
