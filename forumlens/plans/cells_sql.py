"""DuckDB SQL stating what the cell jobs return (tables registered as views)."""

from forumlens.plans.post_sql import with_posts

_CURRENT = """
cur AS (
  SELECT rowkey, family, qualifier, value FROM (SELECT DISTINCT * FROM post_cells)
  QUALIFY row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY version DESC, value DESC) = 1
),
posts AS (
  SELECT rowkey AS id,
    max(CASE WHEN family = 'post-info' AND qualifier = 'title' THEN value END) AS title,
    max(CASE WHEN family = 'post-info' AND qualifier = 'text' THEN value END) AS text,
    max(CASE WHEN family = 'post-info' AND qualifier = 'url' THEN value END) AS url,
    max(CASE WHEN family = 'post-info' AND qualifier = 'community' THEN value END) AS community,
    max(CASE WHEN family = 'general-info' AND qualifier = 'username' THEN value END) AS username,
    max(CASE WHEN family = 'general-info' AND qualifier = 'timestamp' THEN value END) AS "timeStamp",
    max(CASE WHEN family = 'general-info' AND qualifier = 'score' THEN value END) AS score
  FROM cur GROUP BY rowkey
)
"""

_INT = "TRY_CAST(nullif(regexp_extract({c}, '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1), '') AS {t})"

_KNOWN = """(family = 'post-info' AND qualifier IN ('title', 'text', 'url', 'community'))
  OR (family = 'general-info' AND qualifier IN ('username', 'timestamp', 'score'))"""

CELLS_TO_POSTS_SQL = "WITH " + _CURRENT + "SELECT * FROM posts"

TYPED_POST_TABLE_SQL = "WITH " + _CURRENT + f"""
SELECT id AS rowkey, title, {_INT.format(c='score', t='INTEGER')} AS score, text, url, username, community,
       {_INT.format(c='"timeStamp"', t='BIGINT')} AS "timestamp"
FROM posts
"""

CELL_INTEGRITY_SQL = f"""
WITH d AS (SELECT DISTINCT rowkey, family, qualifier, version FROM post_cells),
k AS (SELECT *, ({_KNOWN}) AS known FROM d),
per AS (SELECT rowkey,
          7 - count(DISTINCT CASE WHEN known THEN family || ':' || qualifier END) AS missing_cells,
          count(DISTINCT CASE WHEN NOT known THEN family || ':' || qualifier END) AS unknown_cells,
          count(*) FILTER (WHERE known) - count(DISTINCT CASE WHEN known THEN family || ':' || qualifier END)
            AS old_versions
        FROM k GROUP BY rowkey)
SELECT rowkey, CAST(missing_cells AS INTEGER) AS missing_cells, CAST(unknown_cells AS INTEGER) AS unknown_cells,
       CAST(old_versions AS INTEGER) AS old_versions
FROM per WHERE missing_cells > 0 OR unknown_cells > 0 OR old_versions > 0
"""

TYPED_CAST_FAILURES_SQL = "WITH " + _CURRENT + f"""
SELECT id AS rowkey, 'score' AS "column", score AS raw_value FROM posts
WHERE score IS NOT NULL AND score <> 'null' AND {_INT.format(c='score', t='INTEGER')} IS NULL
UNION ALL
SELECT id, 'timestamp', "timeStamp" FROM posts
WHERE "timeStamp" IS NOT NULL AND "timeStamp" <> 'null' AND {_INT.format(c='"timeStamp"', t='BIGINT')} IS NULL
"""

EXPORT_POST_CELLS_SQL = with_posts("""
SELECT id AS rowkey, c.family, c.qualifier, c.value FROM posts,
LATERAL (VALUES ('post-info', 'title', title), ('post-info', 'text', text), ('post-info', 'url', url),
                ('post-info', 'community', community), ('general-info', 'username', username),
                ('general-info', 'timestamp', "timeStamp"), ('general-info', 'score', score))
  AS c(family, qualifier, value)
""")
