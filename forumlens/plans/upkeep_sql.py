"""DuckDB SQL stating what the table upkeep jobs return."""

from forumlens.plans.listings_sql import DECODE_RAW_SUBMISSIONS_SQL
from forumlens.plans.post_sql import VALIDATED_CTE, with_posts

ERASE_DELETED_AUTHORS_SQL = with_posts("""
SELECT "partition", "offset", id, title, text, url, community,
       CASE WHEN bool_or(username = '[deleted]') OVER (PARTITION BY id) THEN '[deleted]' ELSE username END AS username,
       "timeStamp", score
FROM acc
""")

# The decoder that also takes the creation time from the member 'timestamp'.
_TIME = "json_extract_string(jv, '$.timeStamp')"

QUARANTINE_REPLAY_SQL = "WITH " + VALIDATED_CTE.replace(
    f'{_TIME} AS "timeStamp"',
    f"""coalesce({_TIME}, json_extract_string(jv, '$.timestamp')) AS "timeStamp", {_TIME} IS NULL AS replayed""").replace(
    """username, "timeStamp",
         coalesce(raw_score""", """username, "timeStamp", replayed,
         coalesce(raw_score""") + """
SELECT id, title, text, url, community, username, "timeStamp", score, "partition", "offset", replayed
FROM acc QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, "partition" DESC) = 1
"""

IMPORT_API_ARCHIVE_SQL = f"""
WITH read AS ({DECODE_RAW_SUBMISSIONS_SQL.replace("SELECT fetched_at, requested_as, ok AS accepted,",
                                                  "SELECT fetched_at, payload, ok AS accepted,")})
SELECT id, title, text, url, community, username, "timeStamp", score FROM read WHERE accepted AND id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, payload DESC) = 1
"""

ARCHIVE_OLD_POSTS_SQL = with_posts("""
, seen AS (SELECT id, max(log_time) AS last_seen FROM acc GROUP BY id)
SELECT posts.*, last_seen, last_seen <= (SELECT max(last_seen) FROM seen) - INTERVAL 7 DAY AS archived
FROM posts JOIN seen USING (id)
""")
