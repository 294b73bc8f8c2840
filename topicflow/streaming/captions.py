"""Caption posts inside the stream, whichever arrives first: the post or its picture.

Pictures are captioned in the task that reads them, so only their names and captions are
shuffled. Posts and captions are kept as the state of a join of both streams, without a time
limit, so it does not matter how far apart they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicflow.functions.media import path_basename
from topicflow.operators import media as MD
from topicflow.operators.messages import decode_messages
from topicflow.operators.versions import latest_by
from topicflow.sources.batches import newest_attempts, stream_name, write_batch

BATCH_COLUMN = "batch_id"
CAPTIONED_COLUMNS = ["id", "title", "subreddit", "score", "num_comments", "created_utc", "author", "upvote_ratio",
                     "img_filename", "ocr_text", "selftext", "img_url", "caption_text"]
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def meet_pictures(messages: DataFrame, images: DataFrame, captioner_factory: Callable) -> DataFrame:
    """Posts of a message stream with the captions of an image stream, joined by file name.

    Every post is put out at once without a picture, as a later message without one replaces
    an earlier one that has it, and again as `pictured` when both have arrived. Messages
    without an id and files that are no images are left out. Where the captioner fails, the
    caption is NULL.
    """
    posts = decode_messages(messages).where(F.col("id").isNotNull())
    answers = MD.caption_images(images.select(path_basename("path").alias("image_name"), "content"), captioner_factory)
    # Only a file that does not decode has neither a caption nor an error.
    captions = answers.where("caption_text IS NOT NULL OR error IS NOT NULL").select("image_name", F.col("caption_text").alias("_caption"))
    met = posts.join(captions, F.col("img_filename") == F.col("image_name")).withColumn("caption_text", F.col("_caption"))
    return posts.withColumn("pictured", F.lit(False)).unionByName(met.select(*posts.columns, F.lit(True).alias("pictured")))


def caption_stream(messages: DataFrame, images: DataFrame, captioner_factory: Callable, root: str, checkpoint: str,
                   available_now: bool = False) -> StreamingQuery:
    """Start captioning the posts of both streams into a table at `root` (see `read_captioned`).

    One checkpoint covers both streams and the state. A micro-batch that is repeated after a
    restart replaces its earlier attempt.
    """
    spark = messages.sparkSession
    stream = stream_name(spark, checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, BATCH_COLUMN, batch_id, stream)

    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, STATE_STORE)
    try:
        writer = meet_pictures(messages, images, captioner_factory).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        spark.conf.set(setting, before)


def read_captioned(spark: SparkSession, root: str) -> DataFrame:
    """One row per post whose latest message names a picture that has arrived."""
    log = newest_attempts(spark.read.parquet(root), BATCH_COLUMN).drop(BATCH_COLUMN)
    return latest_by(log, ["id"], ["offset", "partition", "pictured"]).where("pictured").select(*CAPTIONED_COLUMNS)
