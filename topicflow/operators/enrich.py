"""Stored OCR and caption results: latest result per image, joined onto posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.functions.text import join_fragments
from topicflow.operators.versions import latest_by


def latest_results(enrichments: DataFrame, kind: str) -> DataFrame:
    """Latest-produced result of one kind per image: image_name, text, model, produced_at."""
    rows = enrichments.where(F.col("kind") == F.lit(kind)).select("image_name", "produced_at", "fragments", "model")
    latest = latest_by(rows, ["image_name"], ["produced_at"])
    return latest.select("image_name", join_fragments("fragments").alias("text"), "model", "produced_at")


def join_captions(posts: DataFrame, enrichments: DataFrame) -> DataFrame:
    """Inner join of posts to their latest caption on file name; posts without one drop out.

    The caption side is one row per image after resolution, so a hot file name
    on the post side meets a single row (AQE may split that partition).
    """
    captions = latest_results(enrichments, "caption").select(
        F.col("image_name").alias("img_filename"), F.col("text").alias("caption_text"), "model"
    )
    return posts.join(captions, "img_filename", "inner")


def ocr_texts(enrichments: DataFrame) -> DataFrame:
    """The latest OCR paragraphs of each image, space-joined (an empty list gives '')."""
    return latest_results(enrichments, "ocr").select("image_name", F.col("text").alias("ocr_text"))


def refresh_enrichment(archive: DataFrame, enrichments: DataFrame) -> DataFrame:
    """Rewrite archive OCR and caption texts from the latest stored results.

    Both kinds are resolved in one aggregate keyed by image name, then joined
    once; posts without a result keep their own text. Archive rows and column
    order are unchanged.
    """
    result = F.struct("produced_at", "fragments", "model")
    per_image = enrichments.groupBy(F.col("image_name").alias("_image")).agg(
        F.max(F.when(F.col("kind") == "ocr", result)).alias("_ocr"),
        F.max(F.when(F.col("kind") == "caption", result)).alias("_caption"),
    )
    joined = archive.join(per_image, archive["img_filename"] == per_image["_image"], "left")
    ocr = F.when(F.col("_ocr").isNotNull(), join_fragments("_ocr.fragments")).otherwise(F.col("ocr_text"))
    cap = F.when(F.col("_caption").isNotNull(), join_fragments("_caption.fragments")).otherwise(F.col("caption_text"))
    return joined.withColumn("ocr_text", ocr).withColumn("caption_text", cap).select(*archive.columns)
