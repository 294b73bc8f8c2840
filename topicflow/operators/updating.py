"""A topic classifier that learns from new posts alone.

What it knows of its training posts are sums: posts per topic, and per topic and hash
bucket the posts and occurrences. The sums of new posts are added to the saved ones, and
the model that follows from the total is the one that all posts together would give. A
topic without new posts keeps what it has. Model: multinomial naive Bayes over term counts
scaled by IDF, in the same form as the other saved classifiers.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import ElementwiseProduct, HashingTF, Tokenizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.operators.classifier import LABEL_COL, TEXT_COL, check_classes, load_version, save_model
from topicflow.operators.features import NUM_FEATURES, hashed_term_counts

#: Occurrences that every bucket has in every topic from the start.
SMOOTHING = 0.1
SUMS = "sums"


def term_sums(train: DataFrame) -> DataFrame:
    """(label, bucket, posts, tf) of posts with a label and a text; bucket NULL counts all posts of a label."""
    terms = hashed_term_counts(train, TEXT_COL, LABEL_COL).groupBy(LABEL_COL, "bucket").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("tf").alias("tf")
    )
    posts = train.groupBy(LABEL_COL).agg(F.count(F.lit(1)).alias("posts"))
    return terms.unionByName(posts.select(LABEL_COL, F.lit(None).cast("int").alias("bucket"), "posts", F.lit(0.0).alias("tf")))


def add_sums(a: DataFrame, b: DataFrame) -> DataFrame:
    """The sums of two separate sets of posts together."""
    return a.unionByName(b).groupBy(LABEL_COL, "bucket").agg(F.sum("posts").alias("posts"), F.sum("tf").alias("tf"))


def model_from_sums(sums: DataFrame) -> PipelineModel:
    """The classifier that the summed posts give.

    The sums have at most one row per topic and bucket, whatever the number of posts, so
    they are collected. One averaged post per topic, weighted by its number of posts, gives
    the same model as the posts themselves.
    """
    known = sums.toPandas()
    totals = known[known["bucket"].isna()].set_index(LABEL_COL)["posts"].sort_index()
    terms = known[known["bucket"].notna()]
    bucket = terms["bucket"].to_numpy(int)
    having = np.bincount(bucket, terms["posts"].to_numpy(float), NUM_FEATURES)
    idf = np.log((totals.sum() + 1) / (having + 1))
    rows = []
    for label, posts in totals.items():
        mine = (terms[LABEL_COL] == label).to_numpy()
        tf = np.bincount(bucket[mine], terms["tf"].to_numpy(float)[mine], NUM_FEATURES)
        rows.append((float(label), float(posts), Vectors.dense(tf * idf / posts)))
    averages = sums.sparkSession.createDataFrame(rows, [LABEL_COL, "posts", "features"])
    bayes = NaiveBayes(labelCol=LABEL_COL, weightCol="posts", smoothing=SMOOTHING, probabilityCol="")
    return PipelineModel([
        Tokenizer(inputCol=TEXT_COL, outputCol="words"),
        HashingTF(inputCol="words", outputCol="rawFeatures", numFeatures=NUM_FEATURES),
        ElementwiseProduct(inputCol="rawFeatures", outputCol="features", scalingVec=Vectors.dense(idf)),
        bayes.fit(averages),
    ])


def start_model(train: DataFrame, path: str) -> PipelineModel:
    """Learn from the first posts (`all_text`, `label`) and save; all four topics must be among them."""
    check_classes(train)
    return _save(term_sums(train), path)


def update_model(new: DataFrame, path: str) -> PipelineModel:
    """Learn from posts that the model saved last at `path` has not seen, and save the result."""
    spark: SparkSession = new.sparkSession
    _, version = load_version(path)
    return _save(add_sums(spark.read.parquet(f"{path.rstrip('/')}/version={version}/{SUMS}"), term_sums(new)), path)


def _save(sums: DataFrame, path: str) -> PipelineModel:
    sums = sums.persist()
    try:
        model = model_from_sums(sums)
        save_model(model, path, {SUMS: sums})
    finally:
        sums.unpersist()
    return model
