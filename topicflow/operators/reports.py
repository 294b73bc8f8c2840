"""Dashboard reports: term clouds, topic share and topic timelines.

All aggregates combine map-side; top-k filters sit directly on the ranking
window so Spark applies a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicflow.functions.time import AUTO_INTERVALS, epoch_seconds
from topicflow.session import broadcast_if_small

TOPICS = ["sport", "ent", "pol", "oth"]
TOP_K = 25
SHARE_K = 5
MAX_AUTO_BUCKETS = 50
# Keys with several rows are broadcast to the others when at most this many.
MAX_BROADCAST_KEYS = 1_000_000
# Buckets of a timeline that one task makes at a time.
SPINE_BUCKETS = 10_000


def rank_terms(counts: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("category").orderBy(F.col("posts").desc(), F.col("term").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int").alias("rank"), "term", "posts")
    )


def term_post_counts(posts: DataFrame, terms: str, by: str) -> DataFrame:
    """(category, term, posts): rows of each category holding the term at least once.

    `posts` has one row per post and a distinct-term array column.
    """
    return _explode_terms(posts, terms, by).groupBy("category", "term").agg(F.count(F.lit(1)).alias("posts"))


def _explode_terms(posts: DataFrame, terms: str, by: str, *keep: str) -> DataFrame:
    """(category, [kept columns,] term) rows. `explode_outer` plus a NULL filter keeps Spark
    from inferring a `size(terms) > 0` filter below the projection, which would
    evaluate the analyzer twice."""
    exploded = posts.where(F.col(by).isNotNull()).select(F.col(by).alias("category"), *keep, F.explode_outer(F.col(terms)).alias("term"))
    return exploded.where(F.col("term").isNotNull())


def top_terms(posts: DataFrame, terms: str = "terms", by: str = "predicted_category", k: int = TOP_K) -> DataFrame:
    """Per category, the k terms found in the most posts; ties by term (code point)."""
    return rank_terms(term_post_counts(posts, terms, by), k)


def top_terms_distinct_ids(rows: DataFrame, terms: str = "terms", by: str = "category",
                           key: str = "id", k: int = TOP_K) -> DataFrame:
    """Like `top_terms`, counting distinct keys when a key spans several rows.

    Few keys do. Only their terms are shuffled one by one to be counted once; those of all
    other rows are added up before the shuffle.
    """
    several = rows.groupBy(F.col(key).alias("_several")).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1).persist()
    marked = rows.join(broadcast_if_small(several, MAX_BROADCAST_KEYS), F.col(key).eqNullSafe(F.col("_several")), "left")
    shared = F.when(F.col("_rows").isNotNull(), F.struct(F.col(key)))
    exploded = _explode_terms(marked.withColumn("_shared", shared), terms, by, "_shared")
    once = exploded.groupBy("category", "term", "_shared").agg(F.count(F.lit(1)).alias("_n"))
    posts = F.sum(F.when(F.col("_shared").isNull(), F.col("_n")).otherwise(1))
    return rank_terms(once.groupBy("category", "term").agg(posts.alias("posts")), k)


def top_terms_other(posts: DataFrame, terms: str = "terms", by: str = "predicted_category",
                    k: int = TOP_K) -> DataFrame:
    """Per category, posts with at least one term but none of the category's top k.

    The top lists are at most k terms per category, so the lookup is bounded by
    the number of categories; it is persisted, counted and then broadcast.
    Persist `posts` when it is costly to recompute: it is read twice.
    """
    top = top_terms(posts, terms, by, k).groupBy("category").agg(F.collect_list("term").alias("_top")).persist()
    top = broadcast_if_small(top, 10_000)
    p = posts.where(F.col(by).isNotNull()).select(F.col(by).alias("category"), F.col(terms).alias("_terms"))
    joined = p.join(top, "category", "left")
    has_terms = F.size("_terms") > 0
    hits_top = F.coalesce(F.arrays_overlap("_terms", "_top"), F.lit(False))
    return joined.groupBy("category").agg(F.count_if(has_terms & ~hits_top).alias("other_posts"))


def category_share(posts: DataFrame, by: str = "predicted_category", k: int = SHARE_K) -> DataFrame:
    """Count and percentage of the top k categories, the rest folded into 'Other'.

    NULL categories are left out. The ranking and the total are windows
    without a partition, which Spark runs in one task: they see the
    per-category counts, one row per category, never posts, and this keeps the
    job to one pass over the resolved posts.
    """
    counts = posts.where(F.col(by).isNotNull()).groupBy(F.col(by).alias("category")).agg(
        F.count(F.lit(1)).alias("posts")
    )
    ranked = counts.withColumn(
        "_rank", F.row_number().over(Window.orderBy(F.col("posts").desc(), F.col("category").asc()))
    )
    folded = ranked.groupBy(
        F.when(F.col("_rank") <= k, F.col("category")).otherwise(F.lit("Other")).alias("category")
    ).agg(F.sum("posts").alias("posts"))
    total = F.sum("posts").over(Window.partitionBy())
    return folded.select("category", F.col("posts").cast("long"), (F.lit(100.0) * F.col("posts") / total).alias("pct"))


def _bucket_counts(posts: DataFrame, seconds, width, by: str, topics: Sequence[str]) -> DataFrame:
    bucketed = posts.withColumn("_bucket", (F.floor(seconds / width) * width).cast("long"))
    return bucketed.groupBy("_bucket").agg(*[F.count_if(F.col(by) == F.lit(t)).alias(t) for t in topics])


def fill_spine(counts: DataFrame, width, topics: Sequence[str]) -> DataFrame:
    """Every bucket between the first and the last, empty ones kept, 0 shown as NULL.

    A single wrong time can stretch the range to millions of buckets, so the range is first
    cut into pieces that several tasks fill.
    """
    bounds = counts.agg(F.min("_bucket").alias("lo"), F.max("_bucket").alias("hi"))
    piece = width.cast("long") * SPINE_BUCKETS
    pieces = bounds.where(F.col("lo").isNotNull()).select("hi", F.explode(F.sequence("lo", "hi", piece)).alias("from")).repartition("from")
    until = F.least("hi", F.col("from") + piece - width.cast("long"))
    spine = pieces.select(F.explode(F.sequence("from", until, width.cast("long"))).alias("_bucket"))
    return spine.join(counts, "_bucket", "left").select(
        F.timestamp_seconds("_bucket").alias("bucket_start"),
        *[F.nullif(F.col(t), F.lit(0)).cast("long").alias(t) for t in topics],
    )


def category_timeline(posts: DataFrame, time_col: str = "created_timestamp", by: str = "predicted_category",
                      width_seconds: int = 86400, topics: Sequence[str] = TOPICS) -> DataFrame:
    """Posts of each topic per UTC, epoch-aligned bucket; rows without a time are left out."""
    timed = posts.where(F.col(time_col).isNotNull()).select(epoch_seconds(time_col).alias("_s"), by)
    counts = _bucket_counts(timed, F.col("_s"), F.lit(width_seconds), by, topics)
    return fill_spine(counts, F.lit(width_seconds), topics)


def auto_interval(seconds_df: DataFrame, col: str = "_s", max_buckets: int = MAX_AUTO_BUCKETS) -> DataFrame:
    """One row: the smallest candidate width giving at most `max_buckets` buckets."""
    lo, hi = F.min(col), F.max(col)
    fits = [
        F.when(F.floor(hi / F.lit(w)) - F.floor(lo / F.lit(w)) + 1 <= max_buckets, F.lit(w))
        for w in AUTO_INTERVALS
    ]
    return seconds_df.agg(F.coalesce(*fits, F.lit(AUTO_INTERVALS[-1])).cast("long").alias("width"))


def auto_timeline(posts: DataFrame, time_col: str = "created_timestamp", by: str = "predicted_category",
                  max_buckets: int = MAX_AUTO_BUCKETS, topics: Sequence[str] = TOPICS) -> DataFrame:
    """`category_timeline` with the bucket width chosen from the data's time range.

    The width is an uncorrelated scalar subquery over the time column: Spark
    computes it once and every task reads the single value.
    """
    timed = posts.where(F.col(time_col).isNotNull()).select(epoch_seconds(time_col).alias("_s"), by)
    width = auto_interval(timed, "_s", max_buckets).scalar()
    counts = _bucket_counts(timed, F.col("_s"), width, by, topics)
    out = fill_spine(counts, width, topics)
    return out.select("bucket_start", width.alias("bucket_seconds"), *topics)


# Terms the sketch of a category tracks; a count is off by at most 3.5 / SKETCH_TERMS of its post-term pairs.
SKETCH_TERMS = 1 << 17


def approx_top_terms(posts: DataFrame, terms: str = "terms", by: str = "predicted_category", k: int = TOP_K,
                     tracked: int = SKETCH_TERMS) -> DataFrame:
    """Term clouds with approximate counts, from one frequent-items sketch per category.

    Each task sketches its own rows and only the sketches are shuffled, so the exchange
    is bounded by the tracked terms however many distinct ones there are. With 100 terms
    a post a reported count is within 0.3% of the category's posts.
    """
    sketched = _explode_terms(posts, terms, by).groupBy("category").agg(
        F.expr(f"approx_top_k(term, {4 * k}, {tracked})").alias("top")
    )
    counts = sketched.select("category", F.inline("top").alias("term", "posts"))
    return rank_terms(counts, k)
