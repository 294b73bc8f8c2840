"""Hashed term features of the classifier, as long (id, bucket) tables.

Buckets come from MLlib's HashingTF (MurmurHash3 x86 32-bit, seed 42, over the
token's UTF-8 bytes, non-negative modulo the feature count), so these tables
agree with the fitted pipeline. The sparse vectors are unpacked inside the JVM;
no Python touches a row.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.functions.text import classifier_tokens

NUM_FEATURES = 1 << 16


def sparse_entries(df: DataFrame, vector_col: str, keep: list[str]) -> DataFrame:
    """Explode a sparse ML vector column into (index, value) rows beside `keep` columns."""
    vector = F.unwrap_udt(vector_col)
    entries = F.arrays_zip(vector["indices"].alias("bucket"), vector["values"].alias("tf"))
    return df.select(*keep, F.inline(entries))


def hashed_term_counts(docs: DataFrame, text_col: str = "all_text", key: str = "id",
                       num_features: int = NUM_FEATURES) -> DataFrame:
    """(key, bucket, tf): raw token counts per hash bucket, colliding tokens adding up.

    NULL text has no tokens and so no rows.
    """
    words = docs.select(key, classifier_tokens(text_col).alias("_words"))
    hashed = HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features).transform(words)
    return sparse_entries(hashed, "_tf", [key]).select(key, F.col("bucket").cast("int"), "tf")


def idf_weights(tf_rows: DataFrame, docs: DataFrame) -> DataFrame:
    """(bucket, doc_freq, idf) with idf = ln((m + 1) / (doc_freq + 1)), m documents in `docs`.

    The document count is a scalar subquery; the result has at most one row per bucket.
    """
    m = docs.agg(F.count(F.lit(1))).scalar()
    doc_freq = tf_rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    return doc_freq.select("bucket", "doc_freq", F.log((m + 1) / (F.col("doc_freq") + 1)).alias("idf"))


def tfidf_vectors(tf_rows: DataFrame, idf: DataFrame, key: str = "id") -> DataFrame:
    """(key, bucket, weight = tf * idf). The IDF table holds at most one row per
    hash bucket, a bound fixed by the feature count, so it is broadcast."""
    return tf_rows.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
        key, "bucket", (F.col("tf") * F.col("idf")).alias("weight")
    )
