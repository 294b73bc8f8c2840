"""Dashboard jobs over the serving table and the archive.

Each function takes a session and the folder holding the tables and returns
the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions.text import STOP_WORDS, TEXT_FIELDS, all_text, analyze, post_terms
from topicflow.functions.values import keyword_value
from topicflow.operators import reports as R
from topicflow.operators.bounds import topic_quality
from topicflow.operators.served import accuracy, current_posts, filter_posts
from topicflow.operators.taxonomy import attach_label
from topicflow.session import read_table

# Default dashboard filter: one predicted topic over a half-open time range.
DEFAULT_FILTER = {"category": "pol", "start": "2024-03-01 00:00:00+00:00", "end": "2024-06-01 00:00:00+00:00"}


def served_posts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Current served posts (one per id), time parsed; only `columns` if given."""
    return current_posts(read_table(spark, tables_dir, "served"), list(columns) or None)


def _with_terms(posts: DataFrame) -> DataFrame:
    return posts.withColumn("terms", post_terms("all_text"))


def top_terms_by_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term clouds: per predicted topic, the 25 terms of all_text in the most current posts."""
    posts = _with_terms(served_posts(spark, tables_dir, "predicted_category", "all_text"))
    return R.top_terms(posts, "terms", "predicted_category")


def top_terms_by_ground_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which 25 words appear in the most archived posts of each community-derived topic?

    A term counts each archive id once, even when the id has several rows.
    """
    archive = read_table(spark, tables_dir, "archive").select("id", "subreddit", *TEXT_FIELDS)
    labelled = attach_label(archive, read_table(spark, tables_dir, "taxonomy"))
    rows = labelled.select("id", "category", post_terms(all_text()).alias("terms"))
    return R.top_terms_distinct_ids(rows, "terms", "category", "id")


def top_terms_other(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'Other' bucket of each cloud: posts with terms, none of them in the top 25."""
    posts = _with_terms(served_posts(spark, tables_dir, "predicted_category", "all_text")).persist()
    return R.top_terms_other(posts, "terms", "predicted_category")


def top_terms_in_range(spark: SparkSession, tables_dir: str, category: str = DEFAULT_FILTER["category"],
                       start: str = DEFAULT_FILTER["start"], end: str = DEFAULT_FILTER["end"]) -> DataFrame:
    """Term cloud of one predicted topic inside a time range (filtered after resolving)."""
    posts = filter_posts(served_posts(spark, tables_dir, "created_timestamp", "predicted_category", "all_text"),
                         category, start, end)
    ranked = R.top_terms(_with_terms(posts.select("predicted_category", "all_text")), "terms", "predicted_category")
    return ranked.select("rank", "term", "posts")


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term clouds with approximate counts from mergeable sketches (bounded error)."""
    posts = _with_terms(served_posts(spark, tables_dir, "predicted_category", "all_text"))
    return R.approx_top_terms(posts, "terms", "predicted_category")


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic share: count and percentage of current posts of the top five topics, plus Other."""
    return R.category_share(served_posts(spark, tables_dir, "predicted_category"))


def category_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily timeline of current posts per predicted topic, empty days kept."""
    posts = served_posts(spark, tables_dir, "created_timestamp", "predicted_category")
    return R.category_timeline(posts)


def auto_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timeline whose bucket width follows the time range (at most 50 buckets)."""
    posts = served_posts(spark, tables_dir, "created_timestamp", "predicted_category")
    return R.auto_timeline(posts)


def filter_served_posts(spark: SparkSession, tables_dir: str, category: str = DEFAULT_FILTER["category"],
                        start: str = DEFAULT_FILTER["start"], end: str = DEFAULT_FILTER["end"]) -> DataFrame:
    """Current posts of one predicted topic inside [start, end)."""
    posts = filter_posts(served_posts(spark, tables_dir, "created_timestamp", "predicted_category", "score", "title"),
                         category, start, end)
    return posts.select("id", "created_timestamp", "predicted_category", "score", "title")


def served_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and test error of served predictions against the weak labels."""
    return accuracy(served_posts(spark, tables_dir, "predicted_category", "ground_truth_category"))


def topic_quality_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of the served predictions per topic, with bounds for chance."""
    return topic_quality(served_posts(spark, tables_dir, "predicted_category", "ground_truth_category"))


def served_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion matrix of current served posts: posts per (weak label, prediction).

    Rows with either side NULL are left out; `share` is the fraction of the
    label's posts predicted as that topic, so each label's shares sum to 1.
    """
    posts = served_posts(spark, tables_dir, "predicted_category", "ground_truth_category").where(
        F.col("predicted_category").isNotNull() & F.col("ground_truth_category").isNotNull()
    )
    cells = posts.groupBy("ground_truth_category", "predicted_category").agg(F.count(F.lit(1)).alias("posts"))
    per_label = F.sum("posts").over(Window.partitionBy("ground_truth_category"))
    return cells.select("ground_truth_category", "predicted_category", "posts",
                        (F.col("posts") / per_label).alias("share"))


def analyze_post_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index-style tokens of each text field of current posts (stop words kept in titles)."""
    fields = ["title", "selftext", "ocr_text", "caption_text", "all_text"]
    posts = served_posts(spark, tables_dir, *fields)
    per_field = F.array(
        *[
            F.struct(F.lit(f).alias("field"), analyze(f, None if f == "title" else STOP_WORDS).alias("tokens"))
            for f in fields
        ]
    )
    return (
        posts.select("id", F.inline(per_field))
        .where(F.col("tokens").isNotNull())
        .select("id", "field", "tokens")
    )


def keyword_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-string keyword of each text field of current posts; over 256 characters left out."""
    fields = ["title", "selftext", "ocr_text", "caption_text", "all_text"]
    posts = served_posts(spark, tables_dir, *fields)
    return posts.select("id", *[keyword_value(f).alias(f"{f}_kw") for f in fields])


def refresh_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six panels from one resolution of the serving table, as one long table.

    The current posts and their terms are computed once and persisted, then the
    four clouds, the share and the timeline read them. Rows: panel, category,
    rank, term, posts, pct, bucket_start.
    """
    posts = _with_terms(served_posts(spark, tables_dir, "predicted_category", "created_timestamp", "all_text"))
    posts = posts.persist()
    clouds = R.top_terms(posts, "terms", "predicted_category").select(
        F.lit("terms").alias("panel"), "category", "rank", "term", "posts",
        F.lit(None).cast("double").alias("pct"), F.lit(None).cast("timestamp").alias("bucket_start"),
    )
    other = R.top_terms_other(posts, "terms", "predicted_category").select(
        F.lit("terms_other").alias("panel"), "category", F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("term"), F.col("other_posts").alias("posts"),
        F.lit(None).cast("double").alias("pct"), F.lit(None).cast("timestamp").alias("bucket_start"),
    )
    share = R.category_share(posts).select(
        F.lit("share").alias("panel"), "category", F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("term"), "posts", "pct",
        F.lit(None).cast("timestamp").alias("bucket_start"),
    )
    timeline = R.auto_timeline(posts)
    stacked = timeline.select(
        "bucket_start", F.explode(F.array(*[F.struct(F.lit(t).alias("category"), F.col(t).alias("posts"))
                                            for t in R.TOPICS])).alias("c")
    ).select(
        F.lit("timeline").alias("panel"), "c.category", F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("term"), "c.posts", F.lit(None).cast("double").alias("pct"),
        "bucket_start",
    )
    return clouds.unionByName(other).unionByName(share).unionByName(stacked)


# Result SQL (DuckDB, over the tables as views of the same names) stating
# what the jobs above return; the tests compare each job with it.

TOP_K, SHARE_K, TOPICS, MAX_AUTO_BUCKETS = R.TOP_K, R.SHARE_K, R.TOPICS, R.MAX_AUTO_BUCKETS
AUTO_INTERVALS = R.AUTO_INTERVALS
_STOP_LIST = "[" + ", ".join(f"'{w}'" for w in STOP_WORDS) + "]"
# The analyzer's pattern without possessive repeats, which DuckDB does not have.
_PATTERN = r"(?:\p{L}+(?:[.:''’]\p{L}+)*|\p{N}+(?:[.,;''’]\p{N}+)*|[_\p{M}]+)+"


def _terms_sql(expr: str) -> str:
    return (f"list_distinct(list_filter(regexp_extract_all(lower({expr}), '{_PATTERN}'), "
            f"lambda t: NOT list_contains({_STOP_LIST}, t)))")


def _parsed_time_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}(Z|[+-]\\d{{4}})') "
        f"THEN try_strptime(replace({expr}, 'Z', '+0000'), '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' "
        f"WHEN regexp_full_match({expr}, '[0-9]+') THEN make_timestamp(TRY_CAST({expr} AS BIGINT) * 1000) END"
    )


CURRENT_SERVED_SQL = (
    "SELECT * FROM served QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, msg_offset DESC) = 1"
)
CURRENT_POSTS_SQL = (
    f"SELECT * REPLACE ({_parsed_time_sql('created_timestamp')} AS created_timestamp) FROM ({CURRENT_SERVED_SQL})"
)


def _ranked_sql(counts: str, k: int = TOP_K) -> str:
    return (f"SELECT category, CAST(rank AS INTEGER) AS rank, term, CAST(posts AS BIGINT) AS posts FROM ("
            f"SELECT *, row_number() OVER (PARTITION BY category ORDER BY posts DESC, term) AS rank FROM ({counts})"
            f") WHERE rank <= {k}")


TOP_TERMS_BY_PREDICTION_SQL = _ranked_sql(
    f"SELECT category, term, count(*) AS posts FROM (SELECT predicted_category AS category, "
    f"unnest({_terms_sql('all_text')}) AS term FROM ({CURRENT_SERVED_SQL}) WHERE predicted_category IS NOT NULL) "
    f"GROUP BY category, term"
)

_ARCHIVE_TERMS = _terms_sql("concat_ws(' ', a.title, a.selftext, a.ocr_text, a.caption_text)")
TOP_TERMS_BY_GROUND_TRUTH_SQL = _ranked_sql(
    f"SELECT category, term, count(*) AS posts FROM (SELECT DISTINCT category, id, unnest(terms) AS term FROM ("
    f"SELECT a.id, coalesce(t.category, 'oth') AS category, {_ARCHIVE_TERMS} AS terms "
    f"FROM archive a LEFT JOIN taxonomy t ON a.subreddit = t.subreddit)) GROUP BY category, term"
)

_POST_TERMS = (f"SELECT id, predicted_category AS category, {_terms_sql('all_text')} AS terms "
               f"FROM ({CURRENT_SERVED_SQL}) WHERE predicted_category IS NOT NULL")

TOP_TERMS_OTHER_SQL = (
    f"WITH p AS ({_POST_TERMS}), "
    f"c AS (SELECT category, term, count(*) AS posts FROM (SELECT category, unnest(terms) AS term FROM p) GROUP BY ALL), "
    f"top AS (SELECT category, list(term) AS top FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY category ORDER BY posts DESC, term) AS rn FROM c) WHERE rn <= {TOP_K} GROUP BY category) "
    f"SELECT p.category, CAST(count(*) FILTER (WHERE len(p.terms) > 0 AND NOT coalesce(list_has_any(p.terms, top.top), false)) "
    f"AS BIGINT) AS other_posts FROM p LEFT JOIN top USING (category) GROUP BY p.category"
)

_IN_RANGE_COUNTS = (
    f"SELECT category, term, count(*) AS posts FROM (SELECT predicted_category AS category, "
    f"unnest({_terms_sql('all_text')}) AS term FROM ({CURRENT_POSTS_SQL}) WHERE predicted_category = 'pol' "
    f"AND created_timestamp >= TIMESTAMP '2024-03-01 00:00:00' AND created_timestamp < TIMESTAMP '2024-06-01 00:00:00') "
    f"GROUP BY category, term"
)
TOP_TERMS_IN_RANGE_SQL = f"SELECT rank, term, posts FROM ({_ranked_sql(_IN_RANGE_COUNTS)})"

CATEGORY_SHARE_SQL = (
    f"WITH c AS (SELECT predicted_category AS category, count(*) AS posts FROM ({CURRENT_SERVED_SQL}) "
    f"WHERE predicted_category IS NOT NULL GROUP BY 1), "
    f"r AS (SELECT *, row_number() OVER (ORDER BY posts DESC, category) AS rn FROM c), "
    f"f AS (SELECT CASE WHEN rn <= {SHARE_K} THEN category ELSE 'Other' END AS category, sum(posts) AS posts FROM r GROUP BY 1) "
    f"SELECT category, CAST(posts AS BIGINT) AS posts, 100.0 * posts / sum(posts) OVER () AS pct FROM f"
)

_TOPIC_COUNTS = ", ".join(f"count(*) FILTER (WHERE predicted_category = '{t}') AS {t}" for t in TOPICS)
_TOPIC_NULLIF = ", ".join(f"CAST(nullif({t}, 0) AS BIGINT) AS {t}" for t in TOPICS)
_TIMED = (f"SELECT CAST(floor(epoch_us(created_timestamp) / 1000000) AS BIGINT) AS s, predicted_category "
          f"FROM ({CURRENT_POSTS_SQL}) WHERE created_timestamp IS NOT NULL")

CATEGORY_TIMELINE_SQL = (
    f"WITH q AS ({_TIMED}), c AS (SELECT CAST(floor(s / 86400) AS BIGINT) * 86400 AS b, {_TOPIC_COUNTS} FROM q GROUP BY 1), "
    f"sp AS (SELECT unnest(range(min(b), max(b) + 1, 86400)) AS b FROM c) "
    f"SELECT make_timestamp(sp.b * 1000000) AS bucket_start, {_TOPIC_NULLIF} FROM sp LEFT JOIN c USING (b)"
)

AUTO_TIMELINE_SQL = (
    f"WITH q AS ({_TIMED}), "
    f"w AS (SELECT CAST(coalesce(list_filter({AUTO_INTERVALS}, lambda x: floor(max(s) / x) - floor(min(s) / x) + 1 <= {MAX_AUTO_BUCKETS})[1], "
    f"{AUTO_INTERVALS[-1]}) AS BIGINT) AS w FROM q), "
    f"c AS (SELECT CAST(floor(s / (SELECT w FROM w)) AS BIGINT) * (SELECT w FROM w) AS b, {_TOPIC_COUNTS} FROM q GROUP BY 1), "
    f"sp AS (SELECT unnest(range(min(b), max(b) + 1, (SELECT w FROM w))) AS b FROM c) "
    f"SELECT make_timestamp(sp.b * 1000000) AS bucket_start, (SELECT w FROM w) AS bucket_seconds, {_TOPIC_NULLIF} "
    f"FROM sp LEFT JOIN c USING (b)"
)

FILTER_SERVED_POSTS_SQL = (
    f"SELECT id, created_timestamp, predicted_category, score, title FROM ({CURRENT_POSTS_SQL}) "
    f"WHERE predicted_category = 'pol' AND created_timestamp >= TIMESTAMP '2024-03-01 00:00:00' "
    f"AND created_timestamp < TIMESTAMP '2024-06-01 00:00:00'"
)

SERVED_ACCURACY_SQL = (
    f"SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE predicted_category = ground_truth_category) AS BIGINT) AS correct, "
    f"CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE predicted_category = ground_truth_category) / count(*) END AS accuracy, "
    f"CASE WHEN count(*) > 0 THEN 1 - count(*) FILTER (WHERE predicted_category = ground_truth_category) / count(*) END AS test_error "
    f"FROM ({CURRENT_SERVED_SQL}) WHERE predicted_category IS NOT NULL AND ground_truth_category IS NOT NULL"
)

ANALYZE_POST_TEXT_SQL = " UNION ALL ".join(
    f"SELECT id, '{f}' AS field, "
    + (f"regexp_extract_all(lower({f}), '{_PATTERN}')" if f == "title"
       else f"list_filter(regexp_extract_all(lower({f}), '{_PATTERN}'), lambda t: NOT list_contains({_STOP_LIST}, t))")
    + f" AS tokens FROM ({CURRENT_SERVED_SQL}) WHERE {f} IS NOT NULL"
    for f in ["title", "selftext", "ocr_text", "caption_text", "all_text"]
)

KEYWORD_VALUES_SQL = "SELECT id, " + ", ".join(
    f"CASE WHEN length({f}) <= 256 THEN {f} END AS {f}_kw"
    for f in ["title", "selftext", "ocr_text", "caption_text", "all_text"]
) + f" FROM ({CURRENT_SERVED_SQL})"

SERVED_CONFUSION_SQL = (
    f"SELECT ground_truth_category, predicted_category, posts, "
    f"posts / sum(posts) OVER (PARTITION BY ground_truth_category) AS share FROM ("
    f"SELECT ground_truth_category, predicted_category, CAST(count(*) AS BIGINT) AS posts FROM ({CURRENT_SERVED_SQL}) "
    f"WHERE predicted_category IS NOT NULL AND ground_truth_category IS NOT NULL "
    f"GROUP BY ground_truth_category, predicted_category)"
)
