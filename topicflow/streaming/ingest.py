"""Ingestion stream: new submissions -> image posts with a readable file ->
archive (unseen ids, once) and the post topic (every accepted post).

Each micro-batch runs in `foreachBatch`; the archive is appended per batch into
a new attempt of its own folder (readers keep the newest attempt), and the
anti-join against the archive skips that batch, so a batch replayed after a
restart from the checkpoint supersedes itself and no id is archived twice.
The two sinks do not commit together; messages are keyed by id and resolved
downstream, which absorbs a repeated batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from topicflow.operators.curate import archive_rows, exclude_archived, flatten_submissions
from topicflow.operators.media import media_batches
from topicflow.operators.messages import to_messages, to_transport
from topicflow.operators.versions import first_by
from topicflow.plans.collection import MAX_BROADCAST_NAMES, accept_posts, enrich_posts, with_fetched
from topicflow.sources.archive import BATCH_COLUMN, append_archive, read_archive_table
from topicflow.sources.batches import first_batch_number, stream_name, write_batch
from topicflow.sources.streams import write_messages


def ingest_batch(feed_batch: DataFrame, batch_id: int, images: DataFrame, archive_root: str | None,
                 message_sink: str | dict | None = None, fetcher_factory: Callable | None = None,
                 ocr_factory: Callable | None = None, captioner_factory: Callable | None = None,
                 media_store: str | None = None, stream: str = "") -> None:
    """One micro-batch of the submission stream.

    Accepted posts (image posts with a readable file) are forwarded as
    messages, archived or not; unseen ids are archived once, from their first
    kept poll.
    """
    spark = feed_batch.sparkSession
    polls = flatten_submissions(feed_batch, keep=["fetched_at", "is_self", "is_video", "post_hint"]).persist()
    accepted = enriched = None
    try:
        with media_batches(spark):
            if fetcher_factory is not None:
                images = with_fetched(polls, images, fetcher_factory, media_store)
            accepted = accept_posts(polls, images).persist()
            enriched = enrich_posts(accepted, images, ocr_factory, captioner_factory).persist()
            if message_sink is not None:
                ordered = enriched.repartition("id").sortWithinPartitions("fetched_at")
                messages = to_messages(archive_rows(ordered))
                if isinstance(message_sink, dict):
                    write_messages(messages, fmt="kafka", options=message_sink)
                else:
                    write_batch(to_transport(messages, batch_id, stream), message_sink, "batch_id", batch_id, stream)
            if archive_root is not None:
                existing = read_archive_table(spark, archive_root, exclude_batch=f"s{batch_id}", stream=stream)
                new = exclude_archived(first_by(enriched, ["id"], ["fetched_at"]), existing, MAX_BROADCAST_NAMES)
                append_archive(archive_rows(new), archive_root, f"s{batch_id}", stream)
    finally:
        for frame in (enriched, accepted, polls):
            if frame is not None:
                frame.unpersist()


def ingest_stream(feed: DataFrame, images: DataFrame | Callable[[], DataFrame], archive_root: str | None,
                  message_sink: str | dict | None, checkpoint: str, fetcher_factory: Callable | None = None,
                  ocr_factory: Callable | None = None, captioner_factory: Callable | None = None,
                  media_store: str | None = None, available_now: bool = False):
    """Start the ingestion stream over a submission feed (see `read_submission_feed`).

    Pass `images` as a function that opens the image table, and every batch sees the
    images stored by then. A fetcher's files are kept in the folder `media_store`.
    `message_sink` holds Kafka options, or names a folder that `read_message_stream` can
    follow in the topic's place. Without `archive_root` posts are only forwarded. Progress
    is checkpointed; a replayed batch supersedes its own archive attempt, so no id is
    archived twice.
    """
    if fetcher_factory is not None and media_store is None:
        raise ValueError("a fetcher needs a media_store to keep its files in")
    tables = {archive_root: BATCH_COLUMN} if archive_root else {}
    if isinstance(message_sink, str):
        tables[message_sink] = "batch_id"
    first = first_batch_number(feed.sparkSession, checkpoint, tables)
    stream = stream_name(feed.sparkSession, checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        stored = images() if callable(images) else images
        ingest_batch(batch, first + batch_id, stored, archive_root, message_sink,
                     fetcher_factory, ocr_factory, captioner_factory, media_store, stream)

    writer = feed.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
