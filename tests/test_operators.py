"""Laws of the DataFrame operators, on small rows built here and on the tables."""

import datetime

import pytest
from pyspark.sql import functions as F

from topicflow.operators import curate as C
from topicflow.operators import reports as R
from topicflow.operators.served import current_posts, latest_served_rows
from topicflow.operators.versions import latest_by
from topicflow.plans import reports as PR
from topicflow.session import read_table

SERVED = "id string, batch_id long, msg_offset long, score int"


def test_latest_row_wins_and_retries_change_nothing(spark):
    rows = [("a", 0, 5, 1), ("a", 1, 2, 2), ("a", 1, 2, 2), ("b", 0, 1, 7), ("b", 0, 3, 8)]
    df = spark.createDataFrame(rows, SERVED)
    once = sorted(map(tuple, latest_by(df, ["id"], ["batch_id", "msg_offset"]).collect()))
    assert once == [("a", 1, 2, 2), ("b", 0, 3, 8)]
    again = latest_by(df.unionByName(df), ["id"], ["batch_id", "msg_offset"])
    assert sorted(map(tuple, again.collect())) == once
    twice = latest_by(latest_by(df, ["id"], ["batch_id", "msg_offset"]), ["id"], ["batch_id", "msg_offset"])
    assert sorted(map(tuple, twice.collect())) == once


def test_hot_key_resolves_without_windows(spark):
    rows = [("hot", 0, i, i) for i in range(3000)] + [("cold", 0, 1, 1)]
    df = spark.createDataFrame(rows, SERVED).repartition(8)
    plan = latest_by(df, ["id"], ["batch_id", "msg_offset"])._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "partial_max" in plan
    assert sorted(map(tuple, latest_by(df, ["id"], ["batch_id", "msg_offset"]).collect())) == [
        ("cold", 0, 1, 1), ("hot", 0, 2999, 2999)]


def test_split_is_disjoint_complete_and_layout_free(spark, data_dir):
    archive = read_table(spark, f"{data_dir}/sf0.1", "archive").select("id")
    one = C.train_test_split(archive.coalesce(1), 0.8, 7)
    many = C.train_test_split(archive.repartition(13), 0.8, 7)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    per_id = one.groupBy("id").agg(F.countDistinct("side").alias("n"))
    assert per_id.where("n > 1").count() == 0
    ids = one.select("id", "side").distinct()
    share = ids.where("side = 'test'").count() / ids.count()
    assert abs(share - 0.2) <= 0.02


def test_sample_is_exact_reproducible_and_bounded(spark, data_dir):
    archive = C.to_archive_columns(read_table(spark, f"{data_dir}/sf0.01", "archive"))
    a = C.sample_n(archive.coalesce(1), 25, seed=3).collect()
    b = C.sample_n(archive.repartition(7), 25, seed=3).collect()
    assert len(a) == 25 and sorted(map(repr, a)) == sorted(map(repr, b))
    assert C.sample_n(archive, 25, seed=4).exceptAll(archive).count() == 0
    with pytest.raises(ValueError):
        C.sample_n(archive, archive.count() + 1)


def test_quota_needs_four_posts():
    assert C.check_quota_size(10, 4) == 3
    with pytest.raises(ValueError):
        C.check_quota_size(3, 4)


def test_image_post_filter(spark):
    df = spark.createDataFrame(
        [("a", None, None, None), ("b", False, False, "image"), ("c", False, False, "link"),
         ("d", True, False, "image"), ("e", None, True, None), ("f", False, False, "Image")],
        "id string, is_self boolean, is_video boolean, post_hint string",
    )
    assert sorted(r.id for r in C.filter_image_posts(df).collect()) == ["a", "b"]


def test_exclude_archived_keeps_new_ids_once(spark):
    new = spark.createDataFrame([("x", 1), ("x", 2), ("y", 3)], "id string, v int")
    archive = spark.createDataFrame([("y",), ("y",)], "id string")
    assert [r.id for r in C.exclude_archived(new, archive).collect()] == ["x"]


def test_share_sums_to_100_and_folds_the_tail(spark):
    cats = ["a"] * 5 + ["b"] * 4 + ["c"] * 3 + ["d"] * 3 + ["e"] * 2 + ["f"] * 1 + ["g"] * 1 + [None]
    df = spark.createDataFrame([(c,) for c in cats], "predicted_category string")
    rows = {r.category: (r.posts, r.pct) for r in R.category_share(df).collect()}
    assert set(rows) == {"a", "b", "c", "d", "e", "Other"} and rows["Other"][0] == 2
    assert sum(p for p, _ in rows.values()) == 19
    assert abs(sum(pct for _, pct in rows.values()) - 100.0) < 1e-9


def test_timeline_keeps_empty_buckets_and_sums(spark):
    t = datetime.datetime
    df = spark.createDataFrame(
        [(t(2024, 1, 1, 0, 10), "pol"), (t(2024, 1, 1, 2, 5), "pol"), (t(2024, 1, 1, 2, 6), "zzz"), (None, "pol")],
        "created_timestamp timestamp, predicted_category string",
    )
    rows = R.category_timeline(df, width_seconds=3600).orderBy("bucket_start").collect()
    assert [r.bucket_start.hour for r in rows] == [0, 1, 2]
    assert [r.pol for r in rows] == [1, None, 1] and all(r.sport is None for r in rows)


def test_timeline_counts_sum_to_timed_posts(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    posts = PR.served_posts(spark, tables, "created_timestamp", "predicted_category")
    expected = posts.where(F.col("created_timestamp").isNotNull() & F.col("predicted_category").isin(R.TOPICS)).count()
    for df in (R.category_timeline(posts), R.auto_timeline(posts)):
        total = df.select(sum(F.coalesce(F.col(t), F.lit(0)) for t in R.TOPICS).alias("n")).agg(F.sum("n")).first()[0]
        assert total == expected
    assert R.auto_timeline(posts).count() <= R.MAX_AUTO_BUCKETS


def test_approximate_clouds_stay_within_their_bound(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    posts = PR._with_terms(PR.served_posts(spark, tables, "predicted_category", "all_text")).repartition(16)
    exact = R.term_post_counts(posts, "terms", "predicted_category")
    approx = R.approx_top_terms(posts, "terms", "predicted_category").collect()
    n_posts = {r[0]: r[1] for r in posts.groupBy("predicted_category").count().collect()}
    exact_map = {(r.category, r.term): r.posts for r in exact.collect()}
    for r in approx:
        assert abs(exact_map[(r.category, r.term)] - r.posts) <= 0.005 * n_posts[r.category]
    top = {r.category: r.posts for r in R.top_terms(posts, "terms", "predicted_category").where("rank = 25").collect()}
    reported = {(r.category, r.term) for r in approx}
    for (cat, term), n in exact_map.items():
        if n > top.get(cat, 0) + 0.01 * n_posts[cat]:
            assert (cat, term) in reported


def test_current_posts_reads_only_needed_columns(spark, data_dir):
    served = read_table(spark, f"{data_dir}/sf0.01", "served")
    plan = current_posts(served, ["predicted_category"])._jdf.queryExecution().executedPlan().toString()
    assert "all_text" not in plan and "title" not in plan
    assert latest_served_rows(served).count() == served.select("id").distinct().count()


def test_exclude_archived_small_batch_path_agrees(spark, data_dir):
    tables = f"{data_dir}/odd"
    subs = C.latest_polls(read_table(spark, tables, "submissions")).where(C.is_image_post()).select("id", "url")
    archive = read_table(spark, tables, "archive")
    a = sorted(map(tuple, C.exclude_archived(subs, archive).collect()))
    b = sorted(map(tuple, C.exclude_archived(subs, archive, max_broadcast_ids=1_000_000).collect()))
    assert a == b and len(a) > 0
