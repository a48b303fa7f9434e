"""Explicit schemas of every table the jobs read or write.  Nothing is inferred."""

from pyspark.sql import types as T

# Names of the eight post fields, in declaration order.
POST_FIELDS = ["id", "title", "text", "url", "community", "username", "timeStamp", "score"]

# Fields that must be present and not null for a post to be stored (besides a non-empty id).
REQUIRED_FIELDS = ["title", "text", "url", "community", "username", "timeStamp"]

LISTING_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("community", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("created", T.TimestampType()),
    T.StructField("score", T.IntegerType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
])

CELL_SCHEMA = T.StructType([
    T.StructField("rowkey", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("version", T.LongType()),
])

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("requested_as", T.StringType()),
    T.StructField("payload", T.StringType()),
])

TRACKED_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("added_at", T.TimestampType()),
])

POST_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in POST_FIELDS])

# The persisted post table: one row per stored version, with the log position that wrote it.
POST_TABLE_SCHEMA = T.StructType(POST_SCHEMA.fields + [
    T.StructField("seq_partition", T.IntegerType()),
    T.StructField("seq", T.LongType()),
])

TYPED_POST_SCHEMA = T.StructType([
    T.StructField("rowkey", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("community", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

# Message log topics.
POST_TOPIC = "forum.posts"

# Cells of the keyed store: (family, qualifier) -> post field, in the order a post is spread.
CELL_FIELDS = [
    ("post-info", "title", "title"),
    ("post-info", "text", "text"),
    ("post-info", "url", "url"),
    ("post-info", "community", "community"),
    ("general-info", "username", "username"),
    ("general-info", "timestamp", "timeStamp"),
    ("general-info", "score", "score"),
]
