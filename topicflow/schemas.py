"""Fixed schemas of the post at each stage: raw feed, archive, transport record,
message document, served log and serving table."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, F, B, TS = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.FloatType(),
    T.BooleanType(),
    T.TimestampType(),
)


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw submission as polled from the feed (nested community and author records).
SUBMISSION_SCHEMA = _struct(
    [
        ("id", S),
        ("url", S),
        ("title", S),
        ("selftext", S),
        ("subreddit", _struct([("display_name", S)])),
        ("score", I),
        ("num_comments", I),
        ("created_utc", D),
        ("author", _struct([("name", S)])),
        ("upvote_ratio", D),
        ("is_self", B),
        ("is_video", B),
        ("post_hint", S),
        ("fetched_at", TS),
    ]
)

# The ten post fields the collector keeps, flattened.
POST_FIELDS = [
    "id",
    "url",
    "title",
    "selftext",
    "subreddit",
    "score",
    "num_comments",
    "created_utc",
    "author",
    "upvote_ratio",
]

# The collected dataset, in archive column order (columns bind by position in CSV).
ARCHIVE_SCHEMA = _struct(
    [
        ("id", S),
        ("title", S),
        ("subreddit", S),
        ("score", I),
        ("num_comments", I),
        ("created_utc", D),
        ("author", S),
        ("upvote_ratio", F),
        ("img_filename", S),
        ("ocr_text", S),
        ("url", S),
        ("selftext", S),
        ("img_url", S),
        ("caption_text", S),
    ]
)
ARCHIVE_COLUMNS = [f.name for f in ARCHIVE_SCHEMA.fields]

# Columns the archive schema declares required (non-nullable).
ARCHIVE_REQUIRED = [
    "id",
    "title",
    "subreddit",
    "score",
    "num_comments",
    "author",
    "upvote_ratio",
    "img_filename",
    "ocr_text",
    "url",
]

# Transport record of the post topic.
MESSAGE_SCHEMA = _struct(
    [
        ("key", T.BinaryType()),
        ("value", T.BinaryType()),
        ("topic", S),
        ("partition", I),
        ("offset", L),
        ("timestamp", TS),
        ("timestampType", I),
    ]
)

# The thirteen fields of a message's {"document": {...}} envelope.
DOCUMENT_SCHEMA = _struct(
    [
        ("author", S),
        ("ocr_text", S),
        ("upvote_ratio", D),
        ("created_utc", D),
        ("subreddit", S),
        ("img_url", S),
        ("num_comments", I),
        ("id", S),
        ("title", S),
        ("score", I),
        ("img_filename", S),
        ("selftext", S),
        ("caption_text", S),
    ]
)
DOCUMENT_FIELDS = [f.name for f in DOCUMENT_SCHEMA.fields]
ENVELOPE_SCHEMA = _struct([("document", DOCUMENT_SCHEMA)])

# The fifteen served fields, in serving order.
SERVING_SCHEMA = _struct(
    [
        ("id", S),
        ("created_timestamp", TS),
        ("title", S),
        ("selftext", S),
        ("caption_text", S),
        ("ocr_text", S),
        ("score", I),
        ("upvote_ratio", F),
        ("subreddit", S),
        ("img_url", S),
        ("num_comments", I),
        ("img_filename", S),
        ("predicted_category", S),
        ("ground_truth_category", S),
        ("all_text", S),
    ]
)
SERVING_COLUMNS = [f.name for f in SERVING_SCHEMA.fields]

# The served append log: serving fields plus the write version, with the
# creation time still in its text form.
SERVED_LOG_SCHEMA = _struct(
    [("id", S), ("batch_id", L), ("msg_offset", L), ("created_timestamp", S)]
    + [(f.name, f.dataType) for f in SERVING_SCHEMA.fields[2:]]
)
SERVED_LOG_COLUMNS = [f.name for f in SERVED_LOG_SCHEMA.fields]

# Stored image files as a binary-file listing.
BINARY_FILE_SCHEMA = _struct(
    [("path", S), ("modificationTime", TS), ("length", L), ("content", T.BinaryType())]
)

# Decoded image facts: pixel size, channels and the OpenCV-style pixel type code.
IMAGE_INFO_SCHEMA = _struct(
    [("height", I), ("width", I), ("n_channels", I), ("mode", I), ("format", S)]
)
