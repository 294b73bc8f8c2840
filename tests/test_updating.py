"""Updates from new posts alone give the model that all posts together would give."""

import datetime

import pytest
from pyspark.sql import functions as F

from topicflow.operators import classifier as CL
from topicflow.operators import updating as U
from topicflow.plans import classification as C

# Made-up posts: each topic has words of its own.
WORDS = {0.0: "goal match", 1.0: "film song", 2.0: "vote law", 3.0: "cat exam"}


def posts(spark, labels, n=12, extra=""):
    return spark.createDataFrame([(l, f"{WORDS[l]} the {i % 5} {extra}") for l in labels for i in range(n)], "label double, all_text string")


def weights(model):
    bayes = model.stages[-1]
    return bayes.theta.toArray(), bayes.pi.toArray(), model.stages[2].getScalingVec().toArray()


def test_updates_equal_training_on_everything(spark, scratch):
    first, second, none = posts(spark, WORDS), posts(spark, [1.0, 3.0], 7, "new words"), posts(spark, [0.0]).limit(0)
    with pytest.raises(ValueError, match="lack classes"):
        U.start_model(second, f"{scratch}/other")
    U.start_model(first, f"{scratch}/model")
    U.update_model(second, f"{scratch}/model")
    updated = U.update_model(none, f"{scratch}/model")
    whole = U.start_model(first.union(second), f"{scratch}/whole")
    for a, b in zip(weights(updated), weights(whole)):
        assert a == pytest.approx(b, abs=1e-9)
    assert len(CL.model_versions(f"{scratch}/model")) == 3

    CL._LOADED.clear()
    asked = posts(spark, WORDS, 2)
    again = CL.classify(CL.load_model(f"{scratch}/model"), asked).collect()
    assert again == CL.classify(updated, asked).collect()
    assert [r.predicted_category for r in again] == ["sport"] * 2 + ["ent"] * 2 + ["pol"] * 2 + ["oth"] * 2


def test_monthly_steps_cover_the_archive(spark, scratch, data_dir):
    archive, taxonomy = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("archive", "taxonomy"))
    # Times without a month: they count as old.
    archive = archive.withColumn("created_utc", F.when(F.hash("id") % 50 == 0, float("nan")).when(F.hash("id") % 50 == 1, None).otherwise(F.col("created_utc")))
    steps = C.monthly_updates(archive, taxonomy, f"{scratch}/monthly").orderBy("step").collect()
    assert [(r.step, r.month) for r in steps] == [(0, None)] + [(i, datetime.date(2024, 9 + i, 1)) for i in (1, 2, 3)]
    assert sum(r.rows for r in steps) == archive.count()
    assert steps[-1].accuracy > 0.93
