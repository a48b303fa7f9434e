"""The collector's side: allow-listed listings, top pages, post records and their JSON.

A listing is one ranked page of one community in one poll.  The collector keeps the
communities on its allow-list (names compared without regard to case), takes the first
page of each listing by score, turns each submission into the eight-string post record
and sends it as a JSON message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.functions.json import encode_post_json, is_json_object_text
from forumlens.operators.common import broadcast_if_small, ranked_within
from forumlens.operators.messages import REJECT_MISSING_FIELD, REJECT_MISSING_ID, REJECT_UNPARSABLE
from forumlens.schemas import POST_FIELDS

# Members a raw API submission must carry, not null, to become a post record.
RAW_REQUIRED = ["id", "title", "selftext", "url", "community", "author", "created_utc", "score"]

_RAW_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("community", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("created_utc", T.DecimalType(24, 6)),
    T.StructField("score", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])


def allow_list(tracked: DataFrame) -> DataFrame:
    """Distinct upper-cased community names of the allow-list with their (smallest) page size."""
    return (tracked.groupBy(F.upper("name").alias("community_key"))
            .agg(F.min("page_size").alias("page_size")))


def filter_communities(listings: DataFrame, tracked: DataFrame) -> DataFrame:
    """Listing rows of allow-listed communities, matched without regard to case.

    A semi join: every matching row is kept once, whatever the allow-list repeats.
    """
    keys = broadcast_if_small(allow_list(tracked).select("community_key"))
    return listings.join(keys, F.upper(listings["community"]) == keys["community_key"], "left_semi")


def normalize_submissions(listings: DataFrame) -> DataFrame:
    """Typed submissions to the eight-string post record, keeping ``poll_id``.

    text = selftext, username = author, timeStamp = creation time in whole epoch
    milliseconds (floored), score = the integer as decimal text.  NULL stays NULL.
    """
    return listings.select(
        "poll_id", "id", "title", F.col("selftext").alias("text"), "url", "community",
        F.col("author").alias("username"),
        F.unix_millis("created").cast("string").alias("timeStamp"),
        F.col("score").cast("string").alias("score"))


def encode_posts(records: DataFrame) -> DataFrame:
    """Add ``value``: the post record as one JSON object of its non-NULL string fields."""
    return records.withColumn("value", encode_post_json(*POST_FIELDS))


def top_posts_per_listing(listings: DataFrame, tracked: DataFrame, k: int | None = None,
                          since=None, columns: list[str] | None = None) -> DataFrame:
    """Per poll and allow-listed community, the first page of posts ranked by score.

    Exact repeated rows count once and an id keeps only its best row.  A listing is one
    poll_id and upper-cased community (column ``listing``); rank by score descending, then
    id ascending; keep ranks up to the community's page size.  All listing columns are kept.
    ``since`` (a timestamp) restricts the ranking to posts created at or after it, like a
    top listing over a period.  ``columns`` narrows the listing columns carried through the
    ranking shuffle (default: all of them, as the collector needs).
    """
    allowed = allow_list(tracked)
    pages = broadcast_if_small(allowed)
    if k is None:
        k = allowed.agg(F.max("page_size")).first()[0] or 0
    # Exact repeats fall into the same (listing, id) group and collapse in its best row.
    rows = filter_communities(listings, tracked).withColumn("listing", F.upper("community"))
    if since is not None:
        rows = rows.where(F.col("created") >= F.lit(since))
    carried = [c for c in (columns or ["polled_at", "title", "selftext", "url", "community", "author", "created"])
               if c not in ("poll_id", "id", "score")]
    best = (rows.groupBy("poll_id", "listing", "id")
            .agg(F.max(F.struct("score", *carried)).alias("b"))
            .select("poll_id", "listing", "id", "b.*"))
    top = ranked_within(best, ["poll_id", "listing"], [F.col("score").desc(), F.col("id").asc()], k)
    return (top.join(pages, top["listing"] == pages["community_key"])
            .where(F.col("rank") <= F.col("page_size"))
            .drop("community_key", "page_size"))


def read_raw_submissions(payloads: DataFrame) -> DataFrame:
    """Add the post record of each raw API submission, and ``reject_reason`` where it has none.

    timeStamp is created_utc (seconds) times 1000 rounded to an integer; score keeps its digits, or the
    string as written.  Reasons: 'unparsable' when the payload isn't one JSON object, 'missing_id'
    without an id, 'missing_field' when another needed member is absent or null.
    """
    raw = F.from_json("payload", _RAW_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record",
                                                "allowSingleQuotes": "false"})
    parsed = payloads.withColumn("r", raw)
    is_object = (F.col("r").isNotNull() & F.col("r._corrupt_record").isNull()
                 & F.coalesce(is_json_object_text(F.col("payload")), F.lit(False)))
    lacking = F.lit(False)
    for f in RAW_REQUIRED:
        lacking = lacking | F.col(f"r.{f}").isNull()
    reason = (F.when(~is_object, F.lit(REJECT_UNPARSABLE))
              .when(F.col("r.id").isNull(), F.lit(REJECT_MISSING_ID))
              .when(lacking, F.lit(REJECT_MISSING_FIELD)))
    fields = {
        "id": F.col("r.id"), "title": F.col("r.title"), "text": F.col("r.selftext"), "url": F.col("r.url"),
        "community": F.col("r.community"), "username": F.col("r.author"),
        "timeStamp": F.round(F.col("r.created_utc") * 1000).cast("bigint").cast("string"),
        "score": F.col("r.score"),
    }
    return (parsed.withColumn("reject_reason", reason)
            .select(*payloads.columns, "reject_reason",
                    *[F.when(F.col("reject_reason").isNull(), c).alias(n) for n, c in fields.items()]))


def decode_raw_submissions(payloads: DataFrame) -> DataFrame:
    """Map raw API submission JSON to post records, flagging payloads that cannot be used.

    A payload is accepted when it is a JSON object with all of id, title, selftext, url,
    community, author, created_utc and score present and not null.  Rejected payloads carry NULL
    fields.  Repeated rows count once.
    """
    return read_raw_submissions(payloads.dropDuplicates()).select(
        "fetched_at", "requested_as", F.col("reject_reason").isNull().alias("accepted"), *POST_FIELDS)
