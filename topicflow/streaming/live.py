"""The live path: new submissions -> images -> post messages -> archive and serving table.

Two streams share one folder. The first fetches the images of new posts and commits the
posts as messages, one batch at a time. The second follows the commits and classifies the
messages. What a batch decided, such as which fetches failed, is settled by its commit: a
restart reads it from there instead of fetching again, so archive and messages agree.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicflow.functions.media import media_filename
from topicflow.operators.curate import archive_rows, exclude_archived, flatten_submissions, is_image_post
from topicflow.operators.media import describe_images, media_batches, stored_or_fetched
from topicflow.operators.messages import decode_messages, to_messages, to_transport
from topicflow.operators.versions import first_by
from topicflow.plans.collection import MAX_BROADCAST_NAMES
from topicflow.sources.archive import append_archive, read_archive_table
from topicflow.sources.batches import stream_name
from topicflow.sources.log import MessageLog
from topicflow.streaming.classify import classify_stream, read_serving


@dataclass(frozen=True)
class LivePath:
    """Where the live path keeps what it stores, all under one shared folder."""

    root: str

    @property
    def messages(self) -> MessageLog:
        return MessageLog(f"{self.root}/messages")

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def images(self) -> str:
        return f"{self.root}/images"

    @property
    def serving(self) -> str:
        return f"{self.root}/serving"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    def checkpoint(self, stage: str) -> str:
        return f"{self.root}/checkpoints/{stage}"


@dataclass(frozen=True)
class Backends:
    """The user's models and access to the network; each factory runs once per task."""

    fetcher: Callable[[], Callable[[str], bytes]]
    ocr: Callable | None = None
    captioner: Callable | None = None


def with_images(polls: DataFrame, folder: str, backends: Backends) -> DataFrame:
    """Image posts whose file is stored or can be fetched, with the texts read from it.

    Each file is looked at once, however many polls name it, and its bytes stay in the task
    that has them. A post whose file cannot be fetched or does not decode is left out.
    """
    posts = polls.where(is_image_post()).withColumn("img_filename", media_filename("id", "url"))
    wanted = posts.where(F.col("url").isNotNull()).groupBy(F.col("img_filename").alias("image_name")).agg(F.max_by("url", "fetched_at").alias("url"))
    tasks = polls.sparkSession.sparkContext.defaultParallelism
    files = stored_or_fetched(wanted.repartition(tasks, "image_name"), folder, backends.fetcher).where(F.col("error").isNull())
    texts = describe_images(files, backends.ocr, backends.captioner)
    return posts.join(texts.select(F.col("image_name").alias("img_filename"), "ocr_text", "caption_text"), "img_filename")


def publish_batch(feed_batch: DataFrame, batch_id: int, path: LivePath, backends: Backends, stream: str) -> None:
    """Commit one batch's posts as messages, then archive those not archived before.

    Every kept poll is published, in the order of polling. If the batch was committed
    before, only the archive is brought up to date, from the committed messages.
    """
    spark = feed_batch.sparkSession
    if not path.messages.folders(spark, stream, batch_id):
        polls = flatten_submissions(feed_batch, keep=["fetched_at", "is_self", "is_video", "post_hint"]).persist()
        try:
            with media_batches(spark):
                kept = with_images(polls, path.images, backends).repartition("id").sortWithinPartitions("fetched_at")
                path.messages.append(to_transport(to_messages(archive_rows(kept)), batch_id, stream), stream, batch_id)
        finally:
            polls.unpersist()
    published = decode_messages(path.messages.read(spark, path.messages.folders(spark, stream, batch_id)))
    earlier = read_archive_table(spark, path.archive, exclude_batch=f"s{batch_id}", stream=stream)
    posts = first_by(published, ["id"], ["offset", "partition"]).withColumn("url", F.col("img_url"))
    append_archive(archive_rows(exclude_archived(posts, earlier, MAX_BROADCAST_NAMES)), path.archive, f"s{batch_id}", stream)


def publish_submissions(feed: DataFrame, path: LivePath, backends: Backends, available_now: bool = False) -> StreamingQuery:
    """Start the first stage over a feed of submissions (see `read_submission_feed`)."""
    stream = stream_name(feed.sparkSession, path.checkpoint("publish"))

    def run(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, batch_id, path, backends, stream)

    writer = feed.writeStream.foreachBatch(run).option("checkpointLocation", path.checkpoint("publish"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def serve_published(spark: SparkSession, path: LivePath, model_path: str, taxonomy: DataFrame,
                    available_now: bool = False) -> StreamingQuery:
    """Start the second stage: classify what the first one published into the serving table."""
    return classify_stream(
        path.messages.follow(spark), model_path, taxonomy, path.serving, path.rejects, path.checkpoint("serve"),
        available_now=available_now, open_batch=path.messages.open_commits,
    )


def serve_submissions(feed: DataFrame, path: LivePath, backends: Backends, model_path: str, taxonomy: DataFrame) -> DataFrame:
    """Take everything the feed holds now through both stages and return the serving table.

    To run without end, start `publish_submissions` and `serve_published` instead, in one
    application or in two.
    """
    publish_submissions(feed, path, backends, available_now=True).awaitTermination()
    serve_published(feed.sparkSession, path, model_path, taxonomy, available_now=True).awaitTermination()
    return read_serving(feed.sparkSession, path.serving)
