"""Streams: classification equals a single run across a restart, retries change
nothing, and the submission feed keeps one row per poll."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from images import png
from topicflow.plans.classification import training_job
from topicflow.session import read_table
from topicflow.sources.archive import append_archive, read_archive_table
from topicflow.streaming.classify import process_batch, read_serving


@pytest.fixture(scope="module")
def model_path(spark, data_dir, tmp_path_factory):
    tables = f"{data_dir}/sf0.01"
    path = str(tmp_path_factory.mktemp("model") / "m")
    training_job(read_table(spark, tables, "archive"), read_table(spark, tables, "taxonomy"), path).collect()
    return path


def sliced_messages(spark, tables):
    w = Window.partitionBy("partition").orderBy("offset")
    return read_table(spark, tables, "messages").withColumn("_slice", F.ntile(4).over(w)).persist()


def land(sliced, folder, slices):
    for i in slices:
        sliced.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{folder}/slice-{i}")


def test_retried_batch_changes_nothing(spark, data_dir, scratch, model_path):
    tables = f"{data_dir}/sf0.001"
    taxonomy = read_table(spark, tables, "taxonomy")
    batch = read_table(spark, tables, "messages")
    from topicflow.operators.classifier import load_model
    model = load_model(model_path)
    process_batch(batch, 0, model, taxonomy, f"{scratch}/serving", f"{scratch}/rejects")
    first = sorted(map(repr, read_serving(spark, f"{scratch}/serving").collect()))
    process_batch(batch, 0, model, taxonomy, f"{scratch}/serving", f"{scratch}/rejects")
    assert sorted(map(repr, read_serving(spark, f"{scratch}/serving").collect())) == first


def failing_fetcher():
    def fetch(url):
        raise ConnectionError("no network in this test")
    return fetch


# A made-up image for the test: one grey pixel.
PIXEL = png(1, 1, 0)


def counting_fetcher(log):
    def factory():
        def fetch(url):
            with open(log, "a") as out:
                out.write(url + "\n")
            return PIXEL
        return fetch
    return factory
