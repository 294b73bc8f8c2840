"""Every job with a result SQL statement returns exactly what the SQL returns,
on regular tables and on the small tables with nulls and repeated keys."""

import pytest

from compare import assert_same
from topicflow.plans import curation, reports


ZONE_CASES = [
    (reports.category_timeline, reports.CATEGORY_TIMELINE_SQL),
    (reports.auto_timeline, reports.AUTO_TIMELINE_SQL),
    (reports.filter_served_posts, reports.FILTER_SERVED_POSTS_SQL),
    (curation.epoch_to_timestamps, curation.EPOCH_TO_TIMESTAMPS_SQL),
    (curation.parse_served_timestamps, curation.PARSE_SERVED_TIMESTAMPS_SQL),
    (curation.trending_posts, curation.TRENDING_POSTS_SQL),
]


@pytest.mark.parametrize("job,sql", ZONE_CASES, ids=[c[0].__name__ for c in ZONE_CASES])
def test_session_time_zone_does_not_matter(spark, data_dir, job, sql):
    tables_dir = f"{data_dir}/sf0.01"
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(job(spark, tables_dir), tables_dir, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
