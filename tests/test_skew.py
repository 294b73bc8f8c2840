"""A log where one key holds a third of all rows still resolves and reports exactly."""

import datetime

import pandas as pd
from topicflow.operators import reports as R
from topicflow.operators.served import current_posts
from topicflow.functions.text import post_terms


def skewed_log(spark):
    # Made-up served rows for the test: id "hot" is re-served 1000 times, most posts share one day.
    rows = []
    for i in range(1000):
        rows.append(("hot", i // 10, i, "2024-05-01T10:00:00.000+0000", "pol", f"meme vote take {i}"))
    for i in range(2000):
        day = 1 if i % 4 else 2 + i % 20
        rows.append((f"p{i}", i % 7, i, f"2024-05-{day:02d}T12:00:00.000Z", ["sport", "ent", "pol", "oth"][i % 4],
                     f"meme goal {'vote' if i % 3 else 'anime'}"))
    schema = "id string, batch_id long, msg_offset long, created_timestamp string, predicted_category string, all_text string"
    return spark.createDataFrame(rows, schema).repartition(8)


def test_hot_id_and_hot_day(spark):
    log = skewed_log(spark)
    posts = current_posts(log, ["created_timestamp", "predicted_category", "all_text"]).persist()
    pdf = log.toPandas().sort_values(["batch_id", "msg_offset"]).groupby("id").tail(1)
    assert posts.count() == len(pdf) == 2001
    hot = posts.where("id = 'hot'").first()
    assert hot.all_text == "meme vote take 999"
    clouds = {(r.category, r.term): r.posts for r in R.top_terms(posts.withColumn("terms", post_terms("all_text")),
                                                                  "terms", "predicted_category").collect()}
    expected = {}
    for cat, text in zip(pdf["predicted_category"], pdf["all_text"]):
        for term in set(text.lower().split()):
            expected[(cat, term)] = expected.get((cat, term), 0) + 1
    assert all(expected[k] == v for k, v in clouds.items())
    daily = {r.bucket_start.date(): r for r in R.category_timeline(posts).collect()}
    assert sum((r.pol or 0) for r in daily.values()) == int((pdf["predicted_category"] == "pol").sum())
    on_first = (pdf["predicted_category"] == "pol") & pdf["created_timestamp"].str.startswith("2024-05-01")
    assert daily[datetime.date(2024, 5, 1)].pol == int(on_first.sum())
    assert pd.Timestamp(min(daily)) == pd.Timestamp("2024-05-01")
