"""DuckDB SQL stating what the log-audit jobs return (tables registered as views)."""

from forumlens.plans.post_sql import with_posts

_INT = "TRY_CAST(nullif(regexp_extract({c}, '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1), '') AS INTEGER)"

POST_VERSION_HISTORY_SQL = with_posts(f""", h AS (
  SELECT *, {_INT.format(c='score')} AS si,
         row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM acc)
SELECT id, count(*) AS versions, min("offset") AS first_offset, max("offset") AS last_offset,
       min(si) AS min_score, max(si) AS max_score,
       max(CASE WHEN rn = 1 THEN si END) AS latest_score,
       max(CASE WHEN rn = 1 THEN si END) < max(si) AS score_fell
FROM h GROUP BY id
""")

DELETED_AFTER_POSTING_SQL = with_posts("""
SELECT l.id, p.username AS previous_username
FROM (SELECT id, username FROM acc
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, "partition" DESC) = 1) l
JOIN (SELECT id, username FROM acc WHERE username <> '[deleted]'
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, "partition" DESC) = 1) p
  ON l.id = p.id
WHERE l.username = '[deleted]'
""")

OUT_OF_ORDER_VERSIONS_SQL = with_posts("""
SELECT c.id, c."offset" AS current_offset, c.log_time AS current_log_time, c.score AS current_score,
       n."offset" AS newest_offset, n.log_time AS newest_log_time, n.score AS newest_score
FROM (SELECT * FROM acc
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, "partition" DESC) = 1) c
JOIN (SELECT * FROM acc
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_time DESC, "offset" DESC, "partition" DESC) = 1) n
  ON c.id = n.id
WHERE c.log_time < n.log_time
""")

RESEND_RATIO_PER_COMMUNITY_SQL = with_posts("""
SELECT community, count(*) AS messages, count(DISTINCT id) AS posts, count(*) / count(DISTINCT id) AS ratio
FROM acc GROUP BY community
""")

LATE_MESSAGES_SQL = with_posts("""
SELECT "partition", "offset", log_time, lag_seconds FROM (
  SELECT "partition", "offset", log_time, (epoch_us(ahead) - epoch_us(log_time)) / 1e6 AS lag_seconds
  FROM (SELECT "partition", "offset", log_time,
               max(log_time) OVER (PARTITION BY "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
        FROM pos))
WHERE lag_seconds > 600
""")

DUPLICATE_READ_AUDIT_SQL = """
SELECT topic, sum(reads) AS rows_read, count(*) AS messages,
       count(*) FILTER (WHERE reads > 1) AS repeated,
       count(*) FILTER (WHERE variants > 1) AS conflicting
FROM (SELECT topic, "partition", "offset", count(*) AS reads,
             count(DISTINCT {'k': key, 'v': value, 't': log_time}) AS variants
      FROM post_messages GROUP BY topic, "partition", "offset")
GROUP BY topic
"""

JSON_FIELD_COVERAGE_SQL = with_posts("""
SELECT member, count(*) AS messages, count(*) FILTER (WHERE t <> 'VARCHAR') AS non_string
FROM (SELECT DISTINCT "partition", "offset", member, json_type(jv, '$."' || member || '"') AS t
      FROM (SELECT "partition", "offset", jv, unnest(json_keys(jv)) AS member FROM dec WHERE jv IS NOT NULL))
GROUP BY member
""")

QUARANTINE_SUMMARY_SQL = with_posts("""
SELECT reject_reason, count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset
FROM val WHERE reject_reason IS NOT NULL GROUP BY reject_reason
""")

REPLAY_TOPIC_SQL = """
SELECT DISTINCT "partition", "offset", key, value, log_time FROM post_messages WHERE topic = 'forum.posts'
"""

AUTHOR_CHANGES_SQL = with_posts("""
, a AS (SELECT id, username, min({'o': "offset", 'p': "partition"}) AS first_pos, count(*) AS n
        FROM acc WHERE username <> '[deleted]' GROUP BY id, username)
SELECT id, list(username ORDER BY first_pos) AS authors, sum(n) AS named_versions
FROM a GROUP BY id HAVING count(*) > 1
""")

POST_REVISIONS_SQL = with_posts("""
, firsts AS (
  SELECT * FROM (
    SELECT *, lag({'a': title, 'b': text, 'c': url, 'd': community, 'e': username, 'f': "timeStamp", 'g': score})
                OVER w AS before,
              {'a': title, 'b': text, 'c': url, 'd': community, 'e': username, 'f': "timeStamp", 'g': score} AS now
    FROM acc WINDOW w AS (PARTITION BY id ORDER BY "offset", "partition"))
  WHERE before IS NULL OR before <> now
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS revision, title, text, url, community, username, "timeStamp", score,
       "offset" AS from_offset, "partition" AS from_partition,
       lead("offset") OVER w AS to_offset, lead("partition") OVER w AS to_partition
FROM firsts WINDOW w AS (PARTITION BY id ORDER BY "offset", "partition")
""")
