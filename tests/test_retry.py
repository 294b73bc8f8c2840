"""Downloads that are tried again, and bounds on topic quality. Posts and hosts are made up."""

import datetime
import os

import numpy as np

from images import png
from topicflow.operators.bounds import topic_quality

START = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
PICTURE = png(1, 1, 0)


def fetcher_for(log):
    """Fails on the first two calls for "slow" posts and always for "gone" ones; "page" is no image."""
    def factory():
        def fetch(url):
            with open(log, "a+") as calls:
                calls.write(url + "\n")
                calls.seek(0)
                before = calls.read().split().count(url)
            if "gone" in url or ("slow" in url and before < 3):
                raise ConnectionError(url)
            return b"<html>" if "page" in url else PICTURE
        return fetch
    return factory


def test_quality_bounds_agree_with_a_plain_bootstrap(spark):
    rng = np.random.default_rng(3)
    truth = rng.choice(["sport", "ent", "pol"], 600, p=[0.5, 0.3, 0.2])
    said = np.where(rng.random(600) < 0.8, truth, rng.choice(["sport", "ent", "new"], 600))
    rows = [(str(t), str(s)) for t, s in zip(truth, said)] + [(None, "pol"), ("pol", None)]
    posts = spark.createDataFrame(rows, "ground_truth_category string, predicted_category string")
    found = {r.category: r for r in topic_quality(posts.repartition(5)).collect()}
    assert found == {r.category: r for r in topic_quality(posts.coalesce(1)).collect()}
    picks = rng.integers(0, 600, (4000, 600))
    for name in ("sport", "ent", "pol", "new"):
        own, as_said = truth == name, said == name
        score = lambda at: 2 * (own & as_said)[at].sum(-1) / np.maximum(own[at].sum(-1) + as_said[at].sum(-1), 1)
        r = found[name]
        assert (r.labelled, r.predicted, r.correct) == (own.sum(), as_said.sum(), (own & as_said).sum())
        assert abs(r.f1 - score(np.arange(600))) < 1e-12
        low, high = np.percentile(score(picks), [2.5, 97.5])
        assert max(abs(r.f1_low - low), abs(r.f1_high - high)) <= 0.1 * (high - low) + 1e-12
    assert found["new"].recall is None and found["new"].f1 == 0
    assert topic_quality(posts.limit(0)).collect() == []
