"""DuckDB SQL stating what the post-table jobs return, over the stored tables as views.

Used by the tests as an independent statement of each result.
"""

# Decoded and validated distinct positions of the post topic.
VALIDATED_CTE = """
pos AS (
  SELECT DISTINCT * FROM post_messages WHERE topic = 'forum.posts'
),
dec AS (
  SELECT *, CASE WHEN NOT corrupt AND value <> '' THEN value END AS jv FROM (
    SELECT *,
      (value IS NOT NULL AND value <> ''
       AND NOT coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false)) AS corrupt
    FROM pos)
),
fld AS (
  SELECT "partition", "offset", log_time, value, corrupt,
    json_extract_string(jv, '$.id') AS id,
    json_extract_string(jv, '$.title') AS title,
    json_extract_string(jv, '$.text') AS text,
    json_extract_string(jv, '$.url') AS url,
    json_extract_string(jv, '$.community') AS community,
    json_extract_string(jv, '$.username') AS username,
    json_extract_string(jv, '$.timeStamp') AS "timeStamp",
    json_extract_string(jv, '$.score') AS raw_score
  FROM dec
),
val AS (
  SELECT *,
    CASE WHEN value IS NULL OR value = '' OR corrupt THEN 'unparsable'
         WHEN id IS NULL OR id = '' THEN 'missing_id'
         WHEN title IS NULL OR text IS NULL OR url IS NULL OR community IS NULL
              OR username IS NULL OR "timeStamp" IS NULL THEN 'missing_field'
    END AS reject_reason
  FROM fld
),
acc AS (
  SELECT "partition", "offset", log_time, id, title, text, url, community, username, "timeStamp",
         coalesce(raw_score, 'null') AS score
  FROM val WHERE reject_reason IS NULL
),
posts AS (
  SELECT id, title, text, url, community, username, "timeStamp", score FROM acc
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, "partition" DESC) = 1
),
typed AS (
  SELECT id AS rowkey, title,
    TRY_CAST(nullif(regexp_extract(score, '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1), '') AS INTEGER) AS score,
    text, url, username, community,
    TRY_CAST(nullif(regexp_extract("timeStamp", '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1), '') AS BIGINT) AS "timestamp"
  FROM posts
)
"""


def with_posts(select: str) -> str:
    return "WITH " + VALIDATED_CTE + select


VALIDATE_POSTS_SQL = with_posts("""
SELECT "partition", "offset", id,
       CASE WHEN reject_reason IS NULL THEN coalesce(raw_score, 'null') END AS score,
       reject_reason IS NULL AS accepted, reject_reason
FROM val
""")

DECODE_POST_MESSAGES_SQL = with_posts("""
SELECT "partition", "offset", id, title, text, url, community, username, "timeStamp",
       raw_score AS score, corrupt
FROM fld
""")

LATEST_POSTS_SQL = with_posts("SELECT * FROM posts")

COUNT_POSTS_SQL = with_posts("SELECT count(*) AS post_count FROM posts")

TOP_AUTHORS_SQL = with_posts("""
SELECT username, count(*) AS post_count FROM posts
GROUP BY username ORDER BY post_count DESC, username ASC NULLS LAST LIMIT 10
""")

TOP_COMMUNITIES_SQL = with_posts("""
SELECT community, count(*) AS post_count FROM posts
GROUP BY community ORDER BY post_count DESC, community ASC NULLS LAST LIMIT 10
""")

MOST_COMMON_SCORES_SQL = with_posts("""
SELECT score, count(*) AS post_count FROM posts
GROUP BY score ORDER BY post_count DESC, score ASC NULLS LAST LIMIT 10
""")

TYPED_POSTS_SQL = with_posts("SELECT * FROM typed")


def _ranked(report: str, column: str) -> str:
    return f"""
SELECT '{report}' AS report, rank, label, post_count FROM (
  SELECT {column} AS label, count(*) AS post_count,
         row_number() OVER (ORDER BY count(*) DESC, {column} ASC NULLS LAST) AS rank
  FROM posts GROUP BY {column}
) WHERE rank <= 10"""


POST_REPORTS_SQL = with_posts(
    "SELECT 'post_count' AS report, 1 AS rank, CAST(NULL AS VARCHAR) AS label, count(*) AS post_count FROM posts"
    + " UNION ALL " + _ranked("top_authors", "username")
    + " UNION ALL " + _ranked("top_communities", "community")
    + " UNION ALL " + _ranked("most_common_scores", "score"))
