"""Classifier jobs: features of served posts, training on the archive, batch scoring."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.ml.feature import Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.text import all_text, training_text
from topicflow.functions.time import epoch_to_timestamp, utc_date
from topicflow.operators import classifier as CL
from topicflow.operators import features as FT
from topicflow.operators.curate import train_test_split
from topicflow.operators.served import latest_served_rows
from topicflow.operators.taxonomy import attach_label
from topicflow.operators.updating import start_model, update_model
from topicflow.session import fresh_location, read_table, work_root

TRAIN_WEIGHT = 0.8
SPLIT_SEED = 0
# L2 strengths that model selection compares.
REG_PARAMS = (0.0, 0.001, 0.01, 0.1)
# Posts created before this month train the first model that monthly updates continue from.
FIRST_UPDATE = "2024-10-01"


def model_location(spark: SparkSession, tables_dir: str) -> str:
    """Where the classifier trained on the tables in `tables_dir` is saved."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{work_root(spark)}/models/topic-classifier-{tag}"


def training_rows(archive: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """id, label (double) and the training text of every archive row (repeats kept)."""
    labelled = attach_label(archive, taxonomy)
    return labelled.select("id", "label", training_text().alias("all_text"))


def training_job(archive: DataFrame, taxonomy: DataFrame, model_path: str,
                 train_weight: float = TRAIN_WEIGHT, seed: int = SPLIT_SEED) -> DataFrame:
    """Split by a seeded hash of id, fit on the training side, save, evaluate on the rest.

    Term weights are fitted on training rows only. The model is saved before it
    is evaluated, overwriting the last one. Returns one metrics row.
    """
    rows = train_test_split(training_rows(archive, taxonomy), train_weight, seed).persist()
    train = rows.where(F.col("side") == "train")
    test = rows.where(F.col("side") == "test")
    model = CL.train_classifier(train)
    CL.save_model(model, model_path)
    scored = model.transform(test)
    metrics = CL.evaluate(scored).first()
    counts = rows.groupBy("side").count().collect()
    sizes = {r["side"]: r["count"] for r in counts}
    rows.unpersist()
    spark = archive.sparkSession
    return spark.createDataFrame(
        [(sizes.get("train", 0), sizes.get("test", 0), metrics["accuracy"], metrics["test_error"])],
        "train_rows bigint, test_rows bigint, accuracy double, test_error double",
    )


def train_topic_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the archive, save the model and report accuracy on a held-out fifth."""
    archive = read_table(spark, tables_dir, "archive")
    taxonomy = read_table(spark, tables_dir, "taxonomy")
    return training_job(archive, taxonomy, model_location(spark, tables_dir))


def select_model(archive: DataFrame, taxonomy: DataFrame, model_path: str, reg_params: Sequence[float] = REG_PARAMS,
                 train_weight: float = TRAIN_WEIGHT, seed: int = SPLIT_SEED) -> DataFrame:
    """Fit the classifier with each L2 strength and save the one that is best on held-out posts.

    All candidates share one split and one set of term weights. Among equally accurate
    ones the smallest strength wins. Returns one row per candidate.
    """
    rows = train_test_split(training_rows(archive, taxonomy), train_weight, seed).persist()
    try:
        sizes = {r["side"]: r["count"] for r in rows.groupBy("side").count().collect()}
        models = CL.fit_candidates(rows.where(F.col("side") == "train"), reg_params)
        held_out = rows.where(F.col("side") == "test")
        accuracy = [CL.evaluate(m.transform(held_out)).first()["accuracy"] for m in models]
    finally:
        rows.unpersist()
    best = max(range(len(models)), key=lambda i: (accuracy[i] or 0.0, -reg_params[i]))
    CL.save_model(models[best], model_path)
    return archive.sparkSession.createDataFrame(
        [(float(r), sizes.get("train", 0), sizes.get("test", 0), accuracy[i], i == best) for i, r in enumerate(reg_params)],
        "reg_param double, train_rows bigint, validation_rows bigint, accuracy double, chosen boolean",
    )


def select_topic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the classifier per L2 strength; the best one is saved for review.

    It is saved beside the live model, which stays in use until it is replaced.
    """
    archive, taxonomy = read_table(spark, tables_dir, "archive"), read_table(spark, tables_dir, "taxonomy")
    return select_model(archive, taxonomy, f"{model_location(spark, tables_dir)}-selected")


def monthly_updates(archive: DataFrame, taxonomy: DataFrame, model_path: str, first_update: str = FIRST_UPDATE,
                    train_weight: float = TRAIN_WEIGHT, seed: int = SPLIT_SEED) -> DataFrame:
    """Train on the posts before `first_update`, then learn each later month's posts alone.

    Posts without a usable time count as old. Every model is saved under `model_path` and
    judged by the held-out posts of all months. Returns one row per model: its step, the
    month it added (NULL for the first), that period's archive rows, and the accuracy.
    """
    month = F.trunc(utc_date(epoch_to_timestamp("created_utc")), "month")
    dated = archive.withColumn("_month", F.when(month >= F.lit(first_update).cast("date"), month).cast("string"))
    labelled = attach_label(dated, taxonomy).select("id", "label", training_text().alias("all_text"), "_month")
    rows = train_test_split(labelled, train_weight, seed).persist()
    held_out = rows.where(F.col("side") == "test")
    steps = []
    try:
        by_month = rows.groupBy("_month").count().orderBy(F.col("_month").cast("date"))
        sizes = {r["_month"]: r["count"] for r in by_month.collect()}
        for step, added in enumerate([None, *filter(None, sizes)]):
            new = rows.where(F.col("_month").eqNullSafe(F.lit(added)) & (F.col("side") == "train"))
            model = update_model(new, model_path) if step else start_model(new, model_path)
            accuracy = CL.evaluate(model.transform(held_out)).first()["accuracy"]
            steps.append((step, added, sizes.get(added, 0), accuracy))
    finally:
        rows.unpersist()
    found = archive.sparkSession.createDataFrame(steps, "step int, month string, rows long, accuracy double")
    return found.withColumn("month", F.col("month").cast("date"))


def update_topic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the classifier as it learns month after month from newly archived posts alone."""
    archive, taxonomy = read_table(spark, tables_dir, "archive"), read_table(spark, tables_dir, "taxonomy")
    return monthly_updates(archive, taxonomy, fresh_location(spark, "monthly-model"))


def ensure_model(spark: SparkSession, tables_dir: str) -> str:
    """Path of the saved classifier for these tables, training it first if none is saved."""
    path = model_location(spark, tables_dir)
    if not CL.model_versions(path):
        train_topic_classifier(spark, tables_dir).collect()
    return path


def score_archive_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the saved model to archived posts: prediction beside title, community and label."""
    model = CL.load_model(ensure_model(spark, tables_dir))
    archive = attach_label(read_table(spark, tables_dir, "archive"),
                           read_table(spark, tables_dir, "taxonomy"))
    posts = archive.select("id", "title", "subreddit", F.col("category").alias("label_category"),
                           all_text().alias("all_text"))
    return CL.classify(model, posts).select("id", "title", "subreddit", "label_category", "predicted_category")


def prediction_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served predictions against a re-score with the current model.

    Current served posts (one per id) are re-classified from their stored
    `all_text`; per stored predicted topic: posts, how many the current model
    would label differently, and that share. Decides when the serving table
    needs a backfill after retraining.
    """
    model = CL.load_model(ensure_model(spark, tables_dir))
    served = read_table(spark, tables_dir, "served").select("id", "batch_id", "msg_offset", "predicted_category", "all_text")
    current = latest_served_rows(served).where(F.col("predicted_category").isNotNull())
    rescored = CL.classify(model, current.withColumn("all_text", F.coalesce("all_text", F.lit(""))), "rescored")
    changed = F.col("rescored") != F.col("predicted_category")
    return rescored.groupBy("predicted_category").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(changed).alias("changed")
    ).select("predicted_category", "posts", "changed", (F.col("changed") / F.col("posts")).alias("changed_share"))


def tokenize_all_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classifier tokens of each archived post's training text, punctuation kept."""
    archive = read_table(spark, tables_dir, "archive").select("id", training_text().alias("all_text"))
    return Tokenizer(inputCol="all_text", outputCol="words").transform(archive).select("id", "words")


def _current_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    served = read_table(spark, tables_dir, "served").select("id", "batch_id", "msg_offset", "all_text")
    return latest_served_rows(served).select("id", "all_text")


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw term counts of each current served post per hash bucket."""
    return FT.hashed_term_counts(_current_docs(spark, tables_dir))


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and IDF of each hash bucket over the current served posts."""
    docs = _current_docs(spark, tables_dir)
    return FT.idf_weights(FT.hashed_term_counts(docs), docs.select("id"))


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weight of each current served post per hash bucket, fitted on these posts."""
    docs = _current_docs(spark, tables_dir)
    stored = fresh_location(spark, "term-counts")
    FT.hashed_term_counts(docs).write.parquet(stored)
    tf = spark.read.parquet(stored)
    return FT.tfidf_vectors(tf, FT.idf_weights(tf, docs.select("id")))


# Result SQL (DuckDB, over the tables as views of the same names) stating
# what the tokenizer job returns; the tests compare the job with it.

_WS = "[ \\t\\n\\x0B\\f\\r]"
_TRAINING_TEXT = "lower(concat_ws(' ', title, coalesce(selftext, ''), ocr_text, caption_text))"
TOKENIZE_ALL_TEXT_SQL = (
    f"SELECT id, CASE WHEN NOT regexp_matches(t, '{_WS}') THEN [t] WHEN regexp_full_match(t, '{_WS}+') THEN [] "
    f"ELSE string_split_regex(regexp_replace(t, '{_WS}+$', ''), '{_WS}') END AS words "
    f"FROM (SELECT id, {_TRAINING_TEXT} AS t FROM archive)"
)
