"""Collecting posts into the archive, as a stream or as a class-balanced batch.

Both paths keep image posts whose stored file decodes (fetching missing files
first), enrich them with the user's OCR and captioning backends, and append
unseen ids to the archive table. The archive appends per batch into a new
attempt of its own folder (readers keep the newest attempt), and the anti-join
against the archive skips that batch, so a retried batch neither loses nor
repeats a post.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.functions.media import media_filename, path_basename
from topicflow.operators import media as MD
from topicflow.operators.curate import (
    archive_rows,
    check_quota_size,
    exclude_archived,
    flatten_submissions,
    is_image_post,
    latest_polls,
    newest_per_category,
)
from topicflow.session import broadcast_if_small
from topicflow.sources.archive import append_archive, read_archive_table
from topicflow.sources.files import open_files, write_files

# A batch's file names are broadcast to pick their images when at most this many.
MAX_BROADCAST_NAMES = 100_000


def files_of(posts: DataFrame, images: DataFrame) -> DataFrame:
    """(image_name, path, content) of the stored files that `posts` name.

    A micro-batch names few files. They are counted, broadcast and filter the images
    in place, so no bytes are shuffled and no other file is decoded.
    """
    names = posts.select(F.col("img_filename").alias("image_name")).where(F.col("image_name").isNotNull()).distinct()
    files = images.select(path_basename("path").alias("image_name"), "path", "content")
    return files.join(broadcast_if_small(names, MAX_BROADCAST_NAMES), "image_name", "left_semi")


def accept_posts(posts: DataFrame, images: DataFrame) -> DataFrame:
    """Image posts whose stored file `<id>.<ext>` exists and decodes."""
    named = posts.where(is_image_post()).withColumn("img_filename", media_filename("id", "url"))
    readable = MD.decoded_images(files_of(named, images)).where("decodes")
    return named.join(readable.select(F.col("image_name").alias("img_filename")), "img_filename", "left_semi")


def enrich_posts(posts: DataFrame, images: DataFrame, ocr_factory: Callable | None,
                 captioner_factory: Callable | None) -> DataFrame:
    """Add `ocr_text` and `caption_text` from the backends, run on the posts' images only.

    Both models run in one pass over each image's bytes. Where one fails, its text is
    NULL and the other's stays.
    """
    texts = MD.describe_images(files_of(posts, images), ocr_factory, captioner_factory).select(
        F.col("image_name").alias("img_filename"), "ocr_text", "caption_text"
    ).dropDuplicates(["img_filename"])
    return posts.drop("ocr_text", "caption_text").join(texts, "img_filename", "left")


def with_fetched(posts: DataFrame, images: DataFrame, fetcher_factory: Callable, store: str) -> DataFrame:
    """`images` and all files in `store`, after fetching what `posts` need and neither has.

    Each missing file is fetched once, however many polls name it, and saved under its
    name, so later batches and runs find it there.
    """
    kept = open_files(posts.sparkSession, store).select("path", "content")
    known = images.select("path").union(kept.select("path")).select(path_basename("path").alias("image_name"))
    named = posts.where(is_image_post()).withColumn("img_filename", media_filename("id", "url"))
    missing = MD.fetch_candidates(named, known).dropDuplicates(["img_filename"])
    # Names are small, so Spark would put them into few tasks; fetching them takes long.
    missing = missing.repartition(posts.sparkSession.sparkContext.defaultParallelism)
    fetched = MD.fetch_media(missing, fetcher_factory).where(F.col("error").isNull() & F.col("content").isNotNull())
    write_files(fetched.select(F.col("img_filename").alias("name"), "content"), store)
    return images.select("path", "content").union(open_files(posts.sparkSession, store).select("path", "content"))


def build_dataset(submissions: DataFrame, taxonomy: DataFrame, images: DataFrame, archive_root: str,
                  batch_id: str, n: int = 500, fetcher_factory: Callable | None = None,
                  ocr_factory: Callable | None = None, captioner_factory: Callable | None = None,
                  n_categories: int = 4, media_store: str | None = None) -> DataFrame:
    """Class-balanced batch collection appended to the archive; returns the appended rows.

    The newest ceil(n / 4) posts per topic are taken before any filter, so
    fewer may survive: then image posts only, ids not yet archived, a readable
    stored (or freshly fetched) file, enrichment, and the append.
    `batch_id` names this collection run: running again with the same id
    supersedes that run's rows, a new id appends a new batch. With a fetcher,
    `media_store` is the folder that keeps the fetched files.
    """
    if fetcher_factory is not None and media_store is None:
        raise ValueError("a fetcher needs a media_store to keep its files in")
    check_quota_size(n, n_categories)
    latest = flatten_submissions(latest_polls(submissions), keep=["fetched_at", "is_self", "is_video", "post_hint"])
    chosen = newest_per_category(latest, taxonomy, n, n_categories).drop("rank", "category", "category_id").persist()
    existing = read_archive_table(submissions.sparkSession, archive_root, exclude_batch=batch_id)
    fresh = exclude_archived(chosen.where(is_image_post()), existing, MAX_BROADCAST_NAMES).persist()
    with MD.media_batches(submissions.sparkSession):
        if fetcher_factory is not None:
            images = with_fetched(fresh, images, fetcher_factory, media_store)
        accepted = accept_posts(fresh, images).persist()
        enriched = enrich_posts(accepted, images, ocr_factory, captioner_factory)
        target = append_archive(archive_rows(enriched), archive_root, batch_id)
    for frame in (accepted, fresh, chosen):
        frame.unpersist()
    return submissions.sparkSession.read.parquet(target)
