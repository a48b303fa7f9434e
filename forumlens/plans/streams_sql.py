"""DuckDB SQL stating what the streaming jobs return once all input is processed."""

from forumlens.plans.post_sql import _ranked, with_posts

READ_POST_STREAM_SQL = """
SELECT key, value, topic, "partition", "offset" FROM post_messages WHERE topic = 'forum.posts'
"""

READ_LISTING_SNAPSHOTS_SQL = "SELECT * FROM listings"

INGEST_POST_STREAM_SQL = with_posts("SELECT * FROM posts")

REBUILD_POST_TABLE_SQL = with_posts("""
SELECT id, title, text, url, community, username, "timeStamp", score,
       "partition" AS seq_partition, "offset" AS seq
FROM acc QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, "partition" DESC) = 1
""")

LIVE_POST_REPORTS_SQL = with_posts(
    "SELECT 'post_count' AS report, 1 AS rank, CAST(NULL AS VARCHAR) AS label, count(*) AS post_count FROM posts"
    + " UNION ALL " + _ranked("top_authors", "username")
    + " UNION ALL " + _ranked("top_communities", "community")
    + " UNION ALL " + _ranked("most_common_scores", "score"))

NEW_POSTS_FEED_SQL = with_posts("""
SELECT id, "partition" AS first_partition, "offset" AS first_offset, log_time AS first_log_time, community, title
FROM acc QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset", "partition") = 1
""")

SCORE_CHANGE_FEED_SQL = with_posts("""
SELECT id, "partition", "offset", previous_score, score FROM (
  SELECT *, lag(score) OVER (PARTITION BY id ORDER BY "offset", "partition") AS previous_score FROM acc)
WHERE previous_score IS NOT NULL AND previous_score <> score
""")

MESSAGE_RATE_PER_HOUR_SQL = """
SELECT topic, make_timestamp(CAST(floor(epoch_us(log_time) / 3600000000) AS BIGINT) * 3600000000) AS window_start,
       count(*) AS messages
FROM (SELECT DISTINCT topic, "partition", "offset", log_time FROM post_messages)
GROUP BY ALL
"""

TRENDING_POSTS_SQL = with_posts("""
, scored AS (
  SELECT upper(community) AS community, CAST(make_timestamp(epoch_us(log_time)) AS DATE) AS log_date, id,
         "offset", "partition",
         TRY_CAST(nullif(regexp_extract(score, '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1), '') AS INTEGER) AS score
  FROM acc
), spans AS (
  SELECT community, log_date, id, arg_min(score, {'o': "offset", 'p': "partition"}) AS lowest,
         arg_max(score, {'o': "offset", 'p': "partition"}) AS score
  FROM scored WHERE score IS NOT NULL GROUP BY ALL
)
SELECT community, log_date, row_number() OVER (PARTITION BY community, log_date ORDER BY score::BIGINT - lowest DESC, id) AS rank,
       id, score::BIGINT - lowest AS gain, score
FROM spans WHERE score > lowest QUALIFY rank <= 10
""")
