"""The live path from feed to serving table, also when a stage stops between its writes,
and posts that are classified again after retraining."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from images import png
from topicflow.operators.classifier import save_model, train_classifier
from topicflow.schemas import MESSAGE_SCHEMA, SUBMISSION_SCHEMA
from topicflow.sources.archive import read_archive_table
from topicflow.streaming import classify, live

# Made-up communities, posts and pictures.
TOPICS = [("nba", 0, "sport"), ("films", 1, "ent"), ("votes", 2, "pol"), ("cats", 3, "oth")]
PICTURE = png(2, 1, 0)


@pytest.fixture(scope="module")
def taxonomy(spark):
    return spark.createDataFrame(TOPICS, "subreddit string, category_id int, category string")


def train(spark, path, shift=0):
    """A model that knows one word per topic; `shift` moves every word to the next topic."""
    rows = [(f"word{k} " * 3, float((k + shift) % 4)) for k in range(4) for _ in range(6)]
    return save_model(train_classifier(spark.createDataFrame(rows, "all_text string, label double")), path)


def poll(id, minute, community="nba", score=1, url=None, **more):
    at = datetime.datetime(2024, 1, 1, 0, minute)
    row = dict(id=id, url=url or f"http://host/{id}.png", title="word0", selftext="", subreddit={"display_name": community}, score=score,
               num_comments=0, created_utc=1.7e9, author=None, upvote_ratio=float("nan"), is_self=False, is_video=False, post_hint="image", fetched_at=at)
    return tuple((row | more)[f.name] for f in SUBMISSION_SCHEMA.fields)


def fetcher_for(log):
    def factory():
        def fetch(url):
            with open(log, "a") as out:
                out.write(url + "\n")
            if "gone" in url:
                raise ConnectionError(url)
            return b"<html>" if "page" in url else PICTURE
        return fetch
    return factory


def fails_once(monkeypatch, module, name):
    """Make a function raise at its first call, as if the process had stopped there."""
    real, calls = getattr(module, name), []

    def replaced(*args, **kwargs):
        calls.append(1)
        if len(calls) == 1:
            raise OSError("stopped here")
        return real(*args, **kwargs)

    monkeypatch.setattr(module, name, replaced)


def message(offset, id, title, score=1):
    value = f'{{"document": {{"id": "{id}", "title": "{title}", "subreddit": "nba", "score": {score}}}}}'
    return (id.encode(), value.encode(), "image-posts", 0, offset, datetime.datetime(2024, 1, 1), 0)


def test_rescoring_replaces_predictions_but_not_later_messages(spark, taxonomy, scratch):
    model_path, serving = f"{scratch}/model", f"{scratch}/serving"
    assert classify.rescore_serving(spark, serving, train(spark, model_path).rsplit("/", 1)[0]).count() == 0
    model, version = classify.load_version(model_path)

    def deliver(batch_id, *records):
        batch = spark.createDataFrame(records, MESSAGE_SCHEMA)
        classify.process_batch(batch, batch_id, model, taxonomy, serving, f"{scratch}/rejects", "s", version)

    deliver(0, message(1, "x", "word0"), message(2, "y", "word1"))
    deliver(1, message(3, "x", "word2", score=2))
    train(spark, model_path, shift=1)
    for previous in ({"x": "pol", "y": "ent"}, {"x": "oth", "y": "pol"}):
        rows = {r.id: r for r in classify.rescore_serving(spark, serving, model_path).collect()}
        assert {i: r.previous_category for i, r in rows.items()} == previous
        assert {i: (r.predicted_category, r.score) for i, r in rows.items()} == {"x": ("oth", 2), "y": ("pol", 1)}
    deliver(2, message(4, "y", "word3", score=9))
    current = {r.id: (r.predicted_category, r.score) for r in classify.read_serving(spark, serving).collect()}
    assert current == {"x": ("oth", 2), "y": ("oth", 9)}
    compacted = classify.compact_stream_table(spark, serving, f"{scratch}/compacted")
    assert {r.id: (r.predicted_category, r.score) for r in compacted.collect()} == current


def test_broken_off_save_is_not_loaded(spark, scratch):
    from pyspark.ml import PipelineModel

    from topicflow.operators import classifier

    good = train(spark, f"{scratch}/m")
    model = classifier.load_model(f"{scratch}/m")
    PipelineModel(model.stages[:2]).write().save(f"{scratch}/m/version=a9-half")
    assert [f"{scratch}/m/version={v}" for v in classifier.model_versions(f"{scratch}/m")] == [good]
    assert classifier.load_model(f"{scratch}/m") is model


# Made-up transport values that go on after the end of their JSON.
RUNS_ON = ['{"document":{"id":"a"}}}', '{"document":{"id":"a"}}, "x": 1', '{"document":{"id":"a"}}, "w":{"document":{"id":"b"}}',
           '{"document":{"id":"a"}}, [1', '{"document":{"id":"a"}} {}']


def test_compacted_table_is_merged_with_new_batches_only(spark, taxonomy, scratch):
    serving, model_path = f"{scratch}/serving", f"{scratch}/model"
    train(spark, model_path)
    model, version = classify.load_version(model_path)

    def deliver(batch_id, *records):
        batch = spark.createDataFrame(records, MESSAGE_SCHEMA)
        classify.process_batch(batch, batch_id, model, taxonomy, serving, f"{scratch}/rejects", "s", version)

    def scores():
        return {r.id: (r.score, r.predicted_category) for r in classify.read_serving(spark, serving).collect()}

    deliver(0, message(1, "x", "word0"), message(2, "y", "word1"))
    deliver(5, message(3, "z", "word2", score=3))
    before = scores()
    classify.compact_serving(spark, serving)
    assert scores() == before == {"x": (1, "sport"), "y": (1, "ent"), "z": (3, "pol")}
    deliver(4, message(9, "z", "word0", score=8), message(9, "x", "word3", score=2), message(8, "w", "word1"))
    expected = {"x": (2, "oth"), "y": (1, "ent"), "z": (3, "pol"), "w": (1, "ent")}
    assert scores() == expected
    deliver(5, message(3, "z", "word2", score=3))
    train(spark, model_path, shift=1)
    classify.rescore_serving(spark, serving, model_path)
    classify.compact_serving(spark, serving)
    classify.compact_serving(spark, serving)
    moved = {"sport": "ent", "ent": "pol", "pol": "oth", "oth": "sport"}
    assert {i: s for i, (s, _) in scores().items()} == {i: s for i, (s, _) in expected.items()}
    assert set(scores()) == set(expected) and all(c in moved for _, c in scores().values())
