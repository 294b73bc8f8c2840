"""Curation: flatten, deduplicate, filter, select and archive posts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicflow.functions.media import local_image_path, media_filename
from topicflow.functions.text import training_text
from topicflow.functions.time import epoch_to_timestamp
from topicflow.functions.values import finite_or_null, sanitize_non_finite
from topicflow.operators.taxonomy import attach_label, in_taxonomy
from topicflow.operators.versions import distinct_keys, latest_by
from topicflow.schemas import ARCHIVE_REQUIRED, ARCHIVE_SCHEMA, POST_FIELDS, SUBMISSION_SCHEMA


def _field(df: DataFrame, path: str) -> Column:
    """A (possibly nested) submission field, or a typed NULL when the feed lacks it."""
    head, _, tail = path.partition(".")
    dtype = SUBMISSION_SCHEMA[head].dataType
    if head not in df.columns:
        return F.lit(None).cast(dtype[tail].dataType if tail else dtype)
    if tail:
        nested = df.schema[head].dataType
        if tail not in getattr(nested, "fieldNames", lambda: [])():
            return F.lit(None).cast(dtype[tail].dataType)
        return F.col(head).getField(tail)
    return F.col(head)


def flatten_submissions(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flatten raw submissions: community and author records to their names.

    Missing fields become typed NULLs. `keep` lists extra raw columns to carry.
    """
    cols = []
    for name in POST_FIELDS:
        if name == "subreddit":
            cols.append(_field(df, "subreddit.display_name").alias("subreddit"))
        elif name == "author":
            cols.append(_field(df, "author.name").alias("author"))
        else:
            cols.append(_field(df, name).alias(name))
    for name in keep or []:
        cols.append(_field(df, name).alias(name))
    return df.select(*cols)


def normalize_submissions(df: DataFrame) -> DataFrame:
    """The ten post fields of each poll, one row per (id, fetched_at); NaN stays NaN."""
    return flatten_submissions(df, keep=["fetched_at"]).dropDuplicates(["id", "fetched_at"])


def latest_polls(df: DataFrame) -> DataFrame:
    """One row per submission id: its latest poll (greatest fetched_at), raw columns kept."""
    return latest_by(df, ["id"], ["fetched_at"])


def dedupe_submissions(df: DataFrame) -> DataFrame:
    """Latest poll per id, flattened, with the poll time and the media flags."""
    return flatten_submissions(latest_polls(df), keep=["fetched_at", "is_self", "is_video", "post_hint"])


def is_image_post(is_self="is_self", is_video="is_video", post_hint="post_hint") -> Column:
    """Not a self post, not a video, and a hint that is missing or exactly 'image'."""
    hint = F.col(post_hint)
    return (
        ~F.coalesce(F.col(is_self), F.lit(False))
        & ~F.coalesce(F.col(is_video), F.lit(False))
        & (hint.isNull() | (hint == F.lit("image")))
    )


def filter_image_posts(df: DataFrame) -> DataFrame:
    """Keep image posts only. Works on raw or flattened submissions."""
    return df.where(is_image_post())


def exclude_archived(new: DataFrame, archive: DataFrame, max_broadcast_ids: int | None = None) -> DataFrame:
    """Rows of `new` whose id is not in the archive, once per id.

    The archive's ids are deduplicated map-side before the anti-join, so a
    repeated id in the archive costs nothing extra in the shuffle. With
    `max_broadcast_ids`, a batch whose distinct ids are counted to be at most
    that many is broadcast to filter the archive's id column in place: the
    archive is scanned for one column and never shuffled, and the ids it
    shares with the batch (a subset of the batch) are broadcast back.
    """
    if max_broadcast_ids is not None:
        ids = new.select("id").where(F.col("id").isNotNull()).distinct()
        if ids.count() <= max_broadcast_ids:
            seen = archive.select("id").join(F.broadcast(ids), "id", "left_semi").distinct()
            return new.join(F.broadcast(seen), "id", "left_anti").dropDuplicates(["id"])
    return new.join(distinct_keys(archive, "id"), "id", "left_anti").dropDuplicates(["id"])


def to_archive_columns(df: DataFrame) -> DataFrame:
    """Select the 14 archive columns in order with archive types; absent ones are NULL."""
    cols = []
    for f in ARCHIVE_SCHEMA.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def merge_archive(archive: DataFrame, new: DataFrame) -> DataFrame:
    """Bag union aligned by column name; columns the new rows lack are NULL."""
    return to_archive_columns(archive).unionByName(to_archive_columns(new))


def new_archive_batch(submissions: DataFrame, archive: DataFrame) -> DataFrame:
    """Latest poll per id of new image posts not yet archived, as sanitized post fields."""
    latest = latest_polls(submissions).where(is_image_post())
    fresh = exclude_archived(flatten_submissions(latest), archive)
    return sanitize_non_finite(fresh)


def archive_rows(posts: DataFrame) -> DataFrame:
    """Archive rows from flattened posts with an `img_filename`: local img_url, archive types."""
    with_path = posts.withColumn("img_url", local_image_path("img_filename"))
    return to_archive_columns(sanitize_non_finite(with_path))


def to_wire(df: DataFrame) -> DataFrame:
    """Wire form: img_url becomes the source URL; url and any image bytes are dropped."""
    out = df.withColumn("img_url", F.col("url")).drop("url")
    return out.drop(*[c for c in ("image_base64", "content", "image") if c in out.columns])


def fill_missing_text(df: DataFrame, cols=("selftext",)) -> DataFrame:
    """NULL text to the empty string."""
    return df.fillna({c: "" for c in cols})


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL in any column. NaN is a value and stays."""
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def schema_violations(df: DataFrame, required=tuple(ARCHIVE_REQUIRED), key: str = "id") -> DataFrame:
    """One row (key, column_name) per row and required column holding NULL.

    A single map-only pass; the job reports violations instead of failing.
    """
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]), lambda x: x.isNotNull()
    )
    return df.select(F.col(key), F.explode(missing).alias("column_name"))


def prepare_training_rows(archive: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Training examples: creation time, weak label (double) and the combined text."""
    labelled = attach_label(archive, taxonomy)
    return labelled.select(
        "id",
        epoch_to_timestamp("created_utc").alias("created_at"),
        "label",
        training_text().alias("all_text"),
    )


def check_quota_size(n: int, n_categories: int) -> int:
    if n < n_categories:
        raise ValueError(f"n must be at least the number of categories ({n_categories}), got {n}")
    return math.ceil(n / n_categories)


def newest_per_category(latest: DataFrame, taxonomy: DataFrame, n: int = 500, n_categories: int = 4) -> DataFrame:
    """Class-balanced selection: the newest ceil(n / categories) posts of each topic.

    `latest` holds one flattened row per post. Only communities in the taxonomy
    are eligible. Ranking is by created_utc descending (NULL and NaN last), ties
    by id. The rank filter sits right on the window, so Spark limits each group
    map-side (WindowGroupLimit) before the shuffle to the four topic groups.
    """
    quota = check_quota_size(n, n_categories)
    eligible = in_taxonomy(latest, taxonomy)
    created = F.when(F.isnan("created_utc"), F.lit(None)).otherwise(F.col("created_utc"))
    w = Window.partitionBy("category").orderBy(created.desc_nulls_last(), F.col("id").asc())
    return eligible.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= quota)


def seeded_uniform(seed: int, *cols) -> Column:
    """A uniform number in [0, 1) from a seeded hash of the given columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 40)) / F.lit(float(1 << 40))


def sample_n(df: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """Exactly `n` rows without replacement, the same for a seed on any partitioning.

    Rows are ordered by a seeded hash of all their columns (then the columns
    themselves) and the first `n` taken: a bounded top-n, each task keeping `n`.
    """
    total = df.count()
    if n > total:
        raise ValueError(f"cannot draw {n} rows from {total}")
    cols = [F.col(c) for c in df.columns]
    return df.orderBy(F.xxhash64(F.lit(seed), *cols), F.hash(F.lit(seed), *cols), *cols).limit(n)


def train_test_split(df: DataFrame, train_weight: float = 0.8, seed: int = 0, key: str = "id") -> DataFrame:
    """Add `side` = train or test from a seeded hash of the key.

    Equal keys fall on the same side, and no partitioning or row order matters.
    """
    side = F.when(seeded_uniform(seed, F.col(key)) < F.lit(train_weight), F.lit("train")).otherwise(F.lit("test"))
    return df.withColumn("side", side)


def with_media_filename(df: DataFrame) -> DataFrame:
    """Add the stored file name `<id>.<ext>` of each post's URL."""
    return df.withColumn("img_filename", media_filename("id", "url"))


__all__ = [
    "archive_rows",
    "dedupe_submissions",
    "drop_incomplete",
    "exclude_archived",
    "fill_missing_text",
    "filter_image_posts",
    "finite_or_null",
    "flatten_submissions",
    "is_image_post",
    "latest_polls",
    "merge_archive",
    "new_archive_batch",
    "newest_per_category",
    "normalize_submissions",
    "prepare_training_rows",
    "sample_n",
    "schema_violations",
    "seeded_uniform",
    "to_archive_columns",
    "to_wire",
    "train_test_split",
    "with_media_filename",
]
