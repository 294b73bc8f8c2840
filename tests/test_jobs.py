"""Jobs without a SQL statement, checked against brute force or their laws."""

import json
import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from topicflow.operators import reports as R
from topicflow.plans import  reports
from topicflow.session import read_table


def test_dashboard_refresh_equals_the_single_panels(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    panels = reports.refresh_dashboard(spark, tables)
    clouds = {(r.category, r.rank, r.term, r.posts) for r in panels.where("panel = 'terms'").collect()}
    assert clouds == {tuple(r) for r in reports.top_terms_by_prediction(spark, tables).collect()}
    share = {(r.category, r.posts) for r in panels.where("panel = 'share'").collect()}
    assert share == {(r.category, r.posts) for r in reports.category_share(spark, tables).collect()}
    other = {(r.category, r.posts) for r in panels.where("panel = 'terms_other'").collect()}
    assert other == {tuple(r) for r in reports.top_terms_other(spark, tables).collect()}
    timeline = reports.auto_timeline(spark, tables)
    stacked = panels.where("panel = 'timeline'")
    assert stacked.count() == timeline.count() * len(R.TOPICS)
    total = stacked.agg(F.sum("posts")).first()[0]
    assert total == timeline.select(sum(F.coalesce(F.col(t), F.lit(0)) for t in R.TOPICS).alias("n")).agg(F.sum("n")).first()[0]


def test_incremental_compaction_equals_full_and_is_stable(spark, data_dir, scratch):
    from topicflow.plans.curation import compact_incrementally, compact_served

    served = read_table(spark, f"{data_dir}/odd", "served")
    cut = served.approxQuantile("batch_id", [0.5], 0.0)[0]
    full = compact_served(served, f"{scratch}/full")
    first = compact_served(served.where(F.col("batch_id") <= cut), f"{scratch}/first")
    merged = compact_incrementally(first, served.where(F.col("batch_id") > cut), f"{scratch}/merged")
    again = compact_served(full, f"{scratch}/again")
    assert full.count() == served.select("id").distinct().count()
    for other in (merged, again):
        assert other.exceptAll(full.select(*other.columns)).count() == 0
        assert full.exceptAll(other.select(*full.columns)).count() == 0


def test_reports_read_a_compacted_table_like_the_log(spark, data_dir, scratch):
    from topicflow.operators.served import current_posts
    from topicflow.plans.curation import compact_served

    served = read_table(spark, f"{data_dir}/sf0.01", "served")
    compacted = compact_served(served, f"{scratch}/compacted")
    cols = ["created_timestamp", "predicted_category"]
    a = R.category_timeline(current_posts(served, cols))
    b = R.category_timeline(current_posts(compacted, cols))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
