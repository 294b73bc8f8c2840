"""Curation jobs over the raw feed, the archive and the stored enrichment results.

Each function takes a session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions.media import media_filename, url_extension
from topicflow.functions.text import all_text
from topicflow.functions.time import epoch_to_timestamp, format_timestamp, parse_timestamp, utc_date
from topicflow.operators import curate as C
from topicflow.operators.enrich import join_captions as join_caption_rows
from topicflow.operators.enrich import latest_results, ocr_texts, refresh_enrichment
from topicflow.operators.served import latest_served_rows as resolve_served
from topicflow.operators.taxonomy import attach_label, communities_by_category as invert_taxonomy
from topicflow.schemas import SERVING_COLUMNS
from topicflow.session import fresh_location, read_table
from topicflow.sources.archive import open_archive


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def normalize_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten post fields of each poll, flattened; one row per (id, fetched_at)."""
    return C.normalize_submissions(_t(spark, tables_dir, "submissions"))


def dedupe_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per submission id: its latest poll, flattened."""
    return C.dedupe_submissions(_t(spark, tables_dir, "submissions"))


def filter_image_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image posts only: no self posts, no videos, no hint other than image."""
    subs = _t(spark, tables_dir, "submissions").select("id", "fetched_at", "url", "post_hint", "is_self", "is_video")
    return C.filter_image_posts(subs).dropDuplicates(["id", "fetched_at"]).select("id", "fetched_at", "url", "post_hint")


def sanitize_non_finite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NaN and infinite floats to NULL, nested fields included."""
    subs = _t(spark, tables_dir, "submissions").select("id", "fetched_at", "created_utc", "upvote_ratio")
    return C.sanitize_non_finite(subs).dropDuplicates(["id", "fetched_at"])


def to_wire_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived posts in wire form: img_url is the source URL, url is gone."""
    wire = C.to_wire(_t(spark, tables_dir, "archive"))
    return wire.select(
        "author", "ocr_text", "upvote_ratio", "created_utc", "subreddit", "img_url", "num_comments",
        "id", "title", "score", "img_filename", "selftext", "caption_text",
    )


def exclude_archived_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest polls of image posts whose id is not archived yet, once per id."""
    subs = _t(spark, tables_dir, "submissions").select(
        "id", "fetched_at", "url", "title", "subreddit", "is_self", "is_video", "post_hint")
    latest = C.latest_polls(subs).where(C.is_image_post())
    kept = C.exclude_archived(latest, _t(spark, tables_dir, "archive"))
    return kept.select("id", "url", "title", F.col("subreddit.display_name").alias("subreddit"))


def merge_archive_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive plus a batch of new image posts, unioned by column name."""
    archive = _t(spark, tables_dir, "archive")
    new = C.new_archive_batch(_t(spark, tables_dir, "submissions"), archive)
    return C.merge_archive(archive, new)


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing selftext to '', then archive rows still missing a value are dropped."""
    return C.drop_incomplete(C.fill_missing_text(C.to_archive_columns(_t(spark, tables_dir, "archive"))))


def prepare_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training examples: creation time, weak label and combined text of each archive row."""
    return C.prepare_training_rows(_t(spark, tables_dir, "archive"), _t(spark, tables_dir, "taxonomy"))


def build_all_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined text the classifier and reports read, one row per archive row."""
    return _t(spark, tables_dir, "archive").select("id", all_text().alias("all_text"))


def attach_category_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic id, label and name of each archived post's community."""
    posts = _t(spark, tables_dir, "archive").select("id", "subreddit").dropDuplicates(["id", "subreddit"])
    labelled = attach_label(posts, _t(spark, tables_dir, "taxonomy"))
    return labelled.select("id", "subreddit", "category_id", "label", "category")


def unmapped_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weak-label quality: archive communities outside the taxonomy (exact match).

    Each such community (NULL included) with its archive rows and distinct ids,
    and `likely` = the taxonomy community it matches after trimming and
    case-folding (NULL if none), to spot case and white-space variants that
    silently fall to the default topic.
    """
    archive = _t(spark, tables_dir, "archive").select("id", "subreddit")
    taxonomy = _t(spark, tables_dir, "taxonomy").select("subreddit")
    outside = archive.join(taxonomy, "subreddit", "left_anti")
    counts = outside.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("distinct_ids")
    )
    folded = taxonomy.select(F.lower(F.trim("subreddit")).alias("_key"), F.col("subreddit").alias("likely"))
    return counts.join(folded, F.lower(F.trim(counts["subreddit"])) == folded["_key"], "left").select(
        "subreddit", "rows", "distinct_ids", "likely"
    )


def communities_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One '+'-joined community list per topic, as used to subscribe to a topic."""
    return invert_taxonomy(_t(spark, tables_dir, "taxonomy"))


def count_archive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the archive: rows, repeats included, and distinct ids."""
    return _t(spark, tables_dir, "archive").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("distinct_ids")
    )


def archive_schema_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, column) of every archive row missing a value its schema declares required."""
    return C.schema_violations(_t(spark, tables_dir, "archive"))


def epoch_to_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation time of each poll as a UTC instant and in the serving text form."""
    subs = _t(spark, tables_dir, "submissions").select("id", "fetched_at", "created_utc").dropDuplicates(["id", "fetched_at"])
    created = epoch_to_timestamp("created_utc")
    return subs.select("id", "fetched_at", created.alias("created_at"), format_timestamp(created).alias("created_text"))


def parse_served_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served creation-time text parsed: serving format or epoch milliseconds."""
    served = _t(spark, tables_dir, "served").select("id", "batch_id", "msg_offset", "created_timestamp")
    return served.dropDuplicates(["id", "batch_id", "msg_offset"]).select(
        "id", "batch_id", "msg_offset", parse_timestamp("created_timestamp").alias("created_at")
    )


def media_filenames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored image file name of each (id, url): `<id>.<extension of the URL path>`."""
    pairs = _t(spark, tables_dir, "submissions").select("id", "url").distinct()
    return pairs.select("id", "url", url_extension("url").alias("ext"), media_filename("id", "url").alias("img_filename"))


def newest_per_category(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """Newest ceil(n/4) posts of each topic among latest polls of taxonomy communities."""
    subs = _t(spark, tables_dir, "submissions").select("id", "fetched_at", "subreddit", "created_utc")
    latest = C.latest_polls(subs).select("id", F.col("subreddit.display_name").alias("subreddit"), "created_utc")
    ranked = C.newest_per_category(latest, _t(spark, tables_dir, "taxonomy"), n)
    return ranked.select("id", "category", "created_utc", F.col("rank").cast("int"))


def sample_archived_posts(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 0) -> DataFrame:
    """Exactly n archive rows drawn without replacement, reproducible for a seed."""
    return C.sample_n(C.to_archive_columns(_t(spark, tables_dir, "archive")), n, seed)


def split_train_test(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """80/20 split of archive rows by a seeded hash of the id."""
    return C.train_test_split(_t(spark, tables_dir, "archive").select("id"), 0.8, seed)


def join_captions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each archived post's latest caption, joined on the image file name."""
    posts = _t(spark, tables_dir, "archive").select("id", "img_filename").dropDuplicates(["id", "img_filename"])
    return join_caption_rows(posts, _t(spark, tables_dir, "enrichments")).select(
        "id", "img_filename", "caption_text", "model"
    )


def join_ocr_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest OCR paragraphs of each stored image, space-joined."""
    return ocr_texts(_t(spark, tables_dir, "enrichments"))


def refresh_archive_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows with OCR and caption texts rewritten from the latest stored results."""
    archive = C.to_archive_columns(_t(spark, tables_dir, "archive"))
    return refresh_enrichment(archive, _t(spark, tables_dir, "enrichments"))


def top_posters(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Accounts with the most distinct posts per topic in the feed (latest poll per id).

    Deleted accounts (NULL author) are left out. Topic from the community's
    taxonomy entry (default `oth`); rank by posts, ties by account name. A hot
    account is counted map-side before the shuffle, and the rank filter limits
    each topic group map-side as well.
    """
    subs = _t(spark, tables_dir, "submissions").select("id", "fetched_at", "subreddit", "author")
    latest = C.latest_polls(subs).select(
        "id", F.col("subreddit.display_name").alias("subreddit"), F.col("author.name").alias("author")
    ).where(F.col("author").isNotNull())
    labelled = attach_label(latest, _t(spark, tables_dir, "taxonomy"))
    counts = labelled.groupBy("category", "author").agg(F.count(F.lit(1)).alias("posts"))
    w = Window.partitionBy("category").orderBy(F.col("posts").desc(), F.col("author").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "category", F.col("rank").cast("int").alias("rank"), "author", "posts"
    )


def trending_posts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per UTC day and topic, the posts whose score rose most between polls.

    The rises between a day's polls add up to its last score less the last score of
    the post's polled day before. So polls are first reduced to one row per post and
    day, before the shuffle, and only these are put in order.
    """
    polls = _t(spark, tables_dir, "submissions").where(F.col("score").isNotNull()).select(
        "id", utc_date("fetched_at").alias("day"),
        F.struct("fetched_at", "score", "title", F.col("subreddit.display_name").alias("subreddit")).alias("poll"),
    )
    days = polls.groupBy("id", "day").agg(F.min("poll").alias("first"), F.max("poll").alias("last"))
    before = F.lag("last.score").over(Window.partitionBy("id").orderBy("day"))
    gained = F.col("last.score").cast("long") - F.coalesce(before, F.col("first.score"))
    risen = days.select("id", "day", "last.title", "last.subreddit", gained.alias("gained")).where(F.col("gained") > 0)
    labelled = attach_label(risen, _t(spark, tables_dir, "taxonomy"))
    w = Window.partitionBy("day", "category").orderBy(F.col("gained").desc(), F.col("id").asc())
    ranked = labelled.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", "category", "rank", "id", "title", "gained")


def enrichment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which archived posts have stored OCR text and captions, and from which caption model.

    One row per (has_ocr, has_caption, caption_model) with the distinct archive
    ids in it and their share of all archived ids; the latest caption of an
    image names the model. Guides re-runs of the enrichment jobs.
    """
    posts = _t(spark, tables_dir, "archive").select("id", "img_filename").dropDuplicates(["id", "img_filename"])
    enrichments = _t(spark, tables_dir, "enrichments")
    ocr = enrichments.where(F.col("kind") == "ocr").select(F.col("image_name").alias("img_filename")).distinct().withColumn(
        "has_ocr", F.lit(True))
    captions = latest_results(enrichments, "caption").select(
        F.col("image_name").alias("img_filename"), F.lit(True).alias("has_caption"), F.col("model").alias("caption_model")
    )
    flags = posts.join(ocr, "img_filename", "left").join(captions, "img_filename", "left").select(
        "id", F.coalesce("has_ocr", F.lit(False)).alias("has_ocr"),
        F.coalesce("has_caption", F.lit(False)).alias("has_caption"), "caption_model",
    )
    per_id = flags.groupBy("id").agg(F.max(F.struct("has_ocr", "has_caption", "caption_model")).alias("_f"))
    cells = per_id.groupBy("_f.has_ocr", "_f.has_caption", "_f.caption_model").agg(F.count(F.lit(1)).alias("posts"))
    # One row per (has_ocr, has_caption, model) cell, so the total window is tiny.
    total = F.sum("posts").over(Window.partitionBy())
    return cells.select("has_ocr", "has_caption", "caption_model", "posts", (F.col("posts") / total).alias("share"))


def latest_served_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served append log resolved to the current row per post id."""
    return resolve_served(_t(spark, tables_dir, "served"))


def compact_served(served: DataFrame, target: str) -> DataFrame:
    """Write the current served rows, time parsed, to a new location partitioned by date.

    Never in place: `target` must be a new location (an existing one is an
    error). The version columns are kept, so the compacted table can itself be
    compacted again, which changes nothing. Dates are UTC calendar days
    whatever the session time zone. The write is rebalanced by date:
    AQE merges small date partitions and splits a date holding a large share.
    Returns the compacted table read back.
    """
    current = resolve_served(served)
    if dict(current.dtypes)["created_timestamp"] == "string":
        current = current.withColumn("created_timestamp", parse_timestamp("created_timestamp"))
    out = current.withColumn("created_date", utc_date("created_timestamp"))
    out.hint("rebalance", "created_date").write.mode("errorifexists").partitionBy("created_date").parquet(target)
    return served.sparkSession.read.parquet(target).drop("created_date")


def compact_incrementally(compacted: DataFrame, new_log: DataFrame, target: str) -> DataFrame:
    """Merge only the log batches written since the last compaction into it.

    The compacted table keeps its version columns, so resolving the union of it
    and the new batches gives the same table as compacting the whole log, while
    reading just the new part of the log. Written to the new location `target`.
    """
    if dict(new_log.dtypes)["created_timestamp"] == "string":
        new_log = new_log.withColumn("created_timestamp", parse_timestamp("created_timestamp"))
    merged = compacted.select(*new_log.columns).unionByName(new_log)
    return compact_served(merged, target)


def compact_serving_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the served append log into one row per id at a new location."""
    target = fresh_location(spark, "serving-compacted")
    return compact_served(_t(spark, tables_dir, "served"), target).select(*SERVING_COLUMNS)


def open_archive_or_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive at its location, or an empty table with the archive columns."""
    return open_archive(spark, f"{tables_dir.rstrip('/')}/archive.parquet")



# Result SQL (DuckDB, over the tables as views of the same names) stating
# what the jobs above return; the tests compare each job with it.

_FLAT = ("id, url, title, selftext, subreddit.display_name AS subreddit, score, num_comments, created_utc, "
         "author.name AS author, upvote_ratio")
_LATEST_POLLS = "SELECT * FROM submissions QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1"
_IMAGE_POST = "coalesce(is_self, false) = false AND coalesce(is_video, false) = false AND (post_hint IS NULL OR post_hint = 'image')"
_ARCHIVE_COLS = ("id, title, subreddit, score, num_comments, created_utc, author, upvote_ratio, img_filename, "
                 "ocr_text, url, selftext, img_url, caption_text")
_FINITE = "CASE WHEN isfinite({c}) THEN {c} END"
_EPOCH_TS = "CASE WHEN isfinite({c}) THEN make_timestamp(CAST(trunc({c}) AS BIGINT) * 1000000) END"
_CATEGORY_NAME = "CASE {c} WHEN 0 THEN 'sport' WHEN 1 THEN 'ent' WHEN 2 THEN 'pol' ELSE 'oth' END"
_URL_SEGMENT = ("split_part(string_split(regexp_extract({u}, '^(?:[^:/?#]+:)?(?://[^/?#]*)?([^?#]*)', 1), '/')[-1], ';', 1)")
_EXT = f"string_split({_URL_SEGMENT}, '.')[-1]"

NORMALIZE_SUBMISSIONS_SQL = f"SELECT DISTINCT ON (id, fetched_at) {_FLAT}, fetched_at FROM submissions"

DEDUPE_SUBMISSIONS_SQL = f"SELECT {_FLAT}, fetched_at, is_self, is_video, post_hint FROM ({_LATEST_POLLS})"

FILTER_IMAGE_POSTS_SQL = f"SELECT DISTINCT id, fetched_at, url, post_hint FROM submissions WHERE {_IMAGE_POST}"

SANITIZE_NON_FINITE_SQL = (
    f"SELECT DISTINCT id, fetched_at, {_FINITE.format(c='created_utc')} AS created_utc, "
    f"{_FINITE.format(c='upvote_ratio')} AS upvote_ratio FROM submissions"
)

TO_WIRE_FORMAT_SQL = ("SELECT author, ocr_text, upvote_ratio, created_utc, subreddit, url AS img_url, num_comments, "
                      "id, title, score, img_filename, selftext, caption_text FROM archive")

EXCLUDE_ARCHIVED_POSTS_SQL = (
    f"SELECT id, url, title, subreddit.display_name AS subreddit FROM ({_LATEST_POLLS}) "
    f"WHERE {_IMAGE_POST} AND id NOT IN (SELECT id FROM archive)"
)

MERGE_ARCHIVE_BATCHES_SQL = (
    f"SELECT {_ARCHIVE_COLS} FROM archive UNION ALL "
    f"SELECT id, title, subreddit.display_name, score, num_comments, {_FINITE.format(c='created_utc')}, author.name, "
    f"CAST({_FINITE.format(c='upvote_ratio')} AS FLOAT), NULL, NULL, url, selftext, NULL, NULL "
    f"FROM ({_LATEST_POLLS}) WHERE {_IMAGE_POST} AND id NOT IN (SELECT id FROM archive)"
)

DROP_INCOMPLETE_ROWS_SQL = (
    "SELECT id, title, subreddit, score, num_comments, created_utc, author, upvote_ratio, img_filename, ocr_text, "
    "url, coalesce(selftext, '') AS selftext, img_url, caption_text FROM archive WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in ["id", "title", "subreddit", "score", "num_comments", "created_utc",
                                                 "author", "upvote_ratio", "img_filename", "ocr_text", "url",
                                                 "img_url", "caption_text"])
)

PREPARE_TRAINING_ROWS_SQL = (
    f"SELECT a.id, {_EPOCH_TS.format(c='a.created_utc')} AS created_at, "
    f"CAST(coalesce(t.category_id, 3) AS DOUBLE) AS label, "
    f"concat_ws(' ', a.title, coalesce(a.selftext, ''), a.ocr_text, a.caption_text) AS all_text "
    f"FROM archive a LEFT JOIN taxonomy t ON a.subreddit = t.subreddit"
)

BUILD_ALL_TEXT_SQL = "SELECT id, concat_ws(' ', title, selftext, ocr_text, caption_text) AS all_text FROM archive"

ATTACH_CATEGORY_LABEL_SQL = (
    f"SELECT DISTINCT a.id, a.subreddit, CAST(coalesce(t.category_id, 3) AS INTEGER) AS category_id, "
    f"CAST(coalesce(t.category_id, 3) AS DOUBLE) AS label, {_CATEGORY_NAME.format(c='coalesce(t.category_id, 3)')} AS category "
    f"FROM archive a LEFT JOIN taxonomy t ON a.subreddit = t.subreddit"
)

COMMUNITIES_BY_CATEGORY_SQL = (
    f"SELECT category_id, {_CATEGORY_NAME.format(c='category_id')} AS category, "
    f"string_agg(DISTINCT subreddit, '+' ORDER BY subreddit) AS communities, "
    f"CAST(count(DISTINCT subreddit) AS BIGINT) AS n_communities FROM taxonomy GROUP BY category_id"
)

COUNT_ARCHIVE_ROWS_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids FROM archive"

ARCHIVE_SCHEMA_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT id, '{c}' AS column_name FROM archive WHERE {c} IS NULL"
    for c in ["id", "title", "subreddit", "score", "num_comments", "author", "upvote_ratio", "img_filename",
              "ocr_text", "url"]
)

EPOCH_TO_TIMESTAMPS_SQL = (
    f"SELECT id, fetched_at, created_at, strftime(created_at, '%Y-%m-%dT%H:%M:%S') || '.000+0000' AS created_text "
    f"FROM (SELECT DISTINCT id, fetched_at, {_EPOCH_TS.format(c='created_utc')} AS created_at FROM submissions)"
)

_PARSED_TIME = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}(Z|[+-]\\d{{4}})') "
    "THEN try_strptime(replace({c}, 'Z', '+0000'), '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' "
    "WHEN regexp_full_match({c}, '[0-9]+') THEN make_timestamp(TRY_CAST({c} AS BIGINT) * 1000) END"
)

PARSE_SERVED_TIMESTAMPS_SQL = (
    f"SELECT DISTINCT id, batch_id, msg_offset, {_PARSED_TIME.format(c='created_timestamp')} AS created_at FROM served"
)

MEDIA_FILENAMES_SQL = (
    f"SELECT id, url, {_EXT.format(u='url')} AS ext, id || '.' || {_EXT.format(u='url')} AS img_filename "
    f"FROM (SELECT DISTINCT id, url FROM submissions)"
)

NEWEST_PER_CATEGORY_SQL = (
    f"SELECT id, category, created_utc, CAST(rank AS INTEGER) AS rank FROM ("
    f"SELECT l.id, t.category, l.created_utc, row_number() OVER (PARTITION BY t.category ORDER BY "
    f"CASE WHEN isnan(l.created_utc) THEN NULL ELSE l.created_utc END DESC NULLS LAST, l.id) AS rank "
    f"FROM ({_LATEST_POLLS}) l JOIN taxonomy t ON l.subreddit.display_name = t.subreddit) WHERE rank <= 125"
)

_LATEST_RESULT = ("SELECT image_name, coalesce(array_to_string(fragments, ' '), '') AS text, model FROM enrichments "
                  "WHERE kind = '{k}' QUALIFY row_number() OVER (PARTITION BY image_name ORDER BY produced_at DESC) = 1")

JOIN_CAPTIONS_SQL = (
    f"SELECT DISTINCT a.id, a.img_filename, c.text AS caption_text, c.model FROM archive a "
    f"JOIN ({_LATEST_RESULT.format(k='caption')}) c ON a.img_filename = c.image_name"
)

JOIN_OCR_FRAGMENTS_SQL = f"SELECT image_name, text AS ocr_text FROM ({_LATEST_RESULT.format(k='ocr')})"

REFRESH_ARCHIVE_ENRICHMENT_SQL = (
    f"SELECT a.id, a.title, a.subreddit, a.score, a.num_comments, a.created_utc, a.author, a.upvote_ratio, "
    f"a.img_filename, CASE WHEN o.image_name IS NOT NULL THEN o.text ELSE a.ocr_text END AS ocr_text, a.url, "
    f"a.selftext, a.img_url, CASE WHEN c.image_name IS NOT NULL THEN c.text ELSE a.caption_text END AS caption_text "
    f"FROM archive a LEFT JOIN ({_LATEST_RESULT.format(k='ocr')}) o ON a.img_filename = o.image_name "
    f"LEFT JOIN ({_LATEST_RESULT.format(k='caption')}) c ON a.img_filename = c.image_name"
)

LATEST_SERVED_ROWS_SQL = (
    "SELECT * FROM served QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, msg_offset DESC) = 1"
)

COMPACT_SERVING_TABLE_SQL = (
    f"SELECT id, {_PARSED_TIME.format(c='created_timestamp')} AS created_timestamp, title, selftext, caption_text, "
    f"ocr_text, score, upvote_ratio, subreddit, img_url, num_comments, img_filename, predicted_category, "
    f"ground_truth_category, all_text FROM ({LATEST_SERVED_ROWS_SQL})"
)

OPEN_ARCHIVE_OR_EMPTY_SQL = f"SELECT {_ARCHIVE_COLS} FROM archive"

UNMAPPED_COMMUNITIES_SQL = (
    "SELECT o.subreddit, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT o.id) AS BIGINT) AS distinct_ids, "
    "any_value(t.subreddit) AS likely FROM (SELECT id, subreddit FROM archive a WHERE NOT EXISTS "
    "(SELECT 1 FROM taxonomy t WHERE t.subreddit = a.subreddit)) o "
    "LEFT JOIN taxonomy t ON lower(trim(o.subreddit)) = lower(trim(t.subreddit)) GROUP BY o.subreddit"
)

ENRICHMENT_COVERAGE_SQL = (
    "WITH p AS (SELECT DISTINCT id, img_filename FROM archive), "
    "o AS (SELECT DISTINCT image_name FROM enrichments WHERE kind = 'ocr'), "
    "c AS (SELECT image_name, model FROM enrichments WHERE kind = 'caption' "
    "QUALIFY row_number() OVER (PARTITION BY image_name ORDER BY produced_at DESC, model DESC) = 1), "
    "f AS (SELECT p.id, o.image_name IS NOT NULL AS has_ocr, c.image_name IS NOT NULL AS has_caption, "
    "c.model AS caption_model FROM p LEFT JOIN o ON p.img_filename = o.image_name "
    "LEFT JOIN c ON p.img_filename = c.image_name), "
    "g AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY id ORDER BY has_ocr DESC, has_caption DESC, "
    "caption_model DESC NULLS LAST) = 1) "
    "SELECT has_ocr, has_caption, caption_model, CAST(count(*) AS BIGINT) AS posts, "
    "count(*) / sum(count(*)) OVER () AS share FROM g GROUP BY has_ocr, has_caption, caption_model"
)


def _plain_utc(sql: str, column: str) -> str:
    """The query with a zoned timestamp column as a plain UTC timestamp."""
    return f"SELECT * REPLACE ({column} AT TIME ZONE 'UTC' AS {column}) FROM ({sql})"


NORMALIZE_SUBMISSIONS_SQL = _plain_utc(NORMALIZE_SUBMISSIONS_SQL, "fetched_at")
DEDUPE_SUBMISSIONS_SQL = _plain_utc(DEDUPE_SUBMISSIONS_SQL, "fetched_at")
FILTER_IMAGE_POSTS_SQL = _plain_utc(FILTER_IMAGE_POSTS_SQL, "fetched_at")
SANITIZE_NON_FINITE_SQL = _plain_utc(SANITIZE_NON_FINITE_SQL, "fetched_at")
EPOCH_TO_TIMESTAMPS_SQL = _plain_utc(EPOCH_TO_TIMESTAMPS_SQL, "fetched_at")

TOP_POSTERS_SQL = (
    f"SELECT category, CAST(rank AS INTEGER) AS rank, author, posts FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY category ORDER BY posts DESC, author) AS rank FROM ("
    f"SELECT coalesce(t.category, 'oth') AS category, l.author.name AS author, CAST(count(*) AS BIGINT) AS posts "
    f"FROM ({_LATEST_POLLS}) l LEFT JOIN taxonomy t ON l.subreddit.display_name = t.subreddit "
    f"WHERE l.author.name IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 10"
)

TRENDING_POSTS_SQL = (
    "WITH polls AS (SELECT DISTINCT ON (id, fetched_at) *, subreddit.display_name AS name, "
    "CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS day FROM submissions WHERE score IS NOT NULL), "
    "gains AS (SELECT *, score - lag(score) OVER (PARTITION BY id ORDER BY fetched_at) AS gain FROM polls), "
    "days AS (SELECT day, id, sum(gain) AS gained, max_by(row(title, name), fetched_at) AS post FROM gains GROUP BY day, id) "
    "SELECT day, coalesce(category, 'oth') AS category, "
    "row_number() OVER (PARTITION BY day, coalesce(category, 'oth') ORDER BY gained DESC, id) AS rank, "
    "id, post[1] AS title, CAST(gained AS BIGINT) AS gained "
    "FROM days LEFT JOIN taxonomy ON post[2] = taxonomy.subreddit WHERE gained > 0 QUALIFY rank <= 10"
)
