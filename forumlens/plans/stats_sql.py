"""DuckDB SQL stating what the stored-post reports return (tables registered as views)."""

from forumlens.plans.post_sql import with_posts

_WORDS = "regexp_split_to_array(lower({c}), '[^\\p{{L}}\\p{{N}}]+')"

AUTHOR_ACTIVITY_BY_COMMUNITY_SQL = with_posts("""
SELECT community, rank, username, post_count FROM (
  SELECT community, username, count(*) AS post_count,
         row_number() OVER (PARTITION BY community ORDER BY count(*) DESC, username ASC NULLS LAST) AS rank
  FROM posts GROUP BY community, username)
WHERE rank <= 3
""")

COMMUNITY_DAILY_POSTS_SQL = with_posts("""
SELECT community, DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER) AS created_date,
       count(*) AS posts
FROM typed WHERE "timestamp" IS NOT NULL GROUP BY ALL
""")

HOURLY_POSTING_PATTERN_SQL = with_posts("""
SELECT community, CAST(((CAST(floor("timestamp" / 3600000) AS BIGINT) % 24) + 24) % 24 AS INTEGER) AS hour,
       count(*) AS posts
FROM typed WHERE "timestamp" IS NOT NULL GROUP BY ALL
""")

LINK_DOMAIN_COUNTS_SQL = with_posts("""
SELECT CASE WHEN strpos(url, '://') > 0
            THEN nullif(lower(regexp_extract(substr(url, strpos(url, '://') + 3), '^([^/?#:]*)', 1)), '')
       END AS host,
       count(*) AS posts
FROM posts GROUP BY ALL
""")

TEXT_LENGTH_STATS_SQL = with_posts("""
SELECT community, count(*) AS posts,
       count(*) FILTER (WHERE text = '') AS empty_text,
       count(*) FILTER (WHERE text IN ('[removed]', '[deleted]')) AS placeholder_text,
       avg(length(coalesce(text, ''))) AS avg_chars,
       CAST(max(length(coalesce(text, ''))) AS INTEGER) AS max_chars
FROM posts GROUP BY community
""")

SCORE_HISTOGRAM_SQL = with_posts("""
SELECT community,
       CASE WHEN score IS NULL THEN 'null' WHEN score < 0 THEN '<0' WHEN score = 0 THEN '0'
            WHEN score < 10 THEN '1-9' WHEN score < 100 THEN '10-99' WHEN score < 1000 THEN '100-999'
            ELSE '1000+' END AS bucket,
       count(*) AS posts
FROM typed GROUP BY ALL
""")

AUTHOR_COMMUNITY_OVERLAP_SQL = with_posts("""
, m AS (SELECT DISTINCT username, community FROM posts WHERE username IS NOT NULL)
SELECT a.community AS community_a, b.community AS community_b, count(*) AS shared_authors
FROM m a JOIN m b ON a.username = b.username AND a.community < b.community
GROUP BY ALL
""")

NEW_AUTHORS_PER_DAY_SQL = with_posts("""
SELECT DATE '1970-01-01' + CAST(floor(first_ms / 86400000) AS INTEGER) AS first_date, count(*) AS new_authors
FROM (SELECT username, min("timestamp") AS first_ms FROM typed WHERE "timestamp" IS NOT NULL GROUP BY username)
GROUP BY 1
""")

TOP_POSTS_BY_SCORE_SQL = with_posts("""
SELECT community, rank, id, score, title FROM (
  SELECT community, rowkey AS id, score, title,
         row_number() OVER (PARTITION BY community ORDER BY score DESC, rowkey ASC) AS rank
  FROM typed WHERE score IS NOT NULL)
WHERE rank <= 10
""")

COMMUNITY_SCORE_SUMMARY_SQL = with_posts("""
SELECT community, count(*) AS posts, count(score) AS scored, CAST(sum(score) AS BIGINT) AS total_score,
       sum(score) / count(score) AS avg_score, min(score) AS min_score, max(score) AS max_score
FROM typed GROUP BY community
""")

TITLE_TERM_COUNTS_SQL = with_posts(f"""
, w AS (SELECT community, unnest({_WORDS.format(c='title')}) AS term FROM posts)
SELECT community, rank, term, occurrences FROM (
  SELECT community, term, count(*) AS occurrences,
         row_number() OVER (PARTITION BY community ORDER BY count(*) DESC, term ASC) AS rank
  FROM w WHERE term <> '' GROUP BY community, term)
WHERE rank <= 20
""")

COMMUNITY_KEYWORDS_TFIDF_SQL = with_posts(f"""
, w AS (SELECT community, unnest({_WORDS.format(c='title')}) AS term FROM posts
        UNION ALL
        SELECT community, unnest({_WORDS.format(c='text')}) AS term FROM posts),
c AS (SELECT community, term, count(*) AS n FROM w WHERE term <> '' GROUP BY community, term),
l AS (SELECT community, sum(n) AS dl FROM c GROUP BY community),
d AS (SELECT term, count(*) AS df FROM c GROUP BY term),
nd AS (SELECT count(*) AS docs FROM l),
s AS (SELECT c.community, c.term, (c.n / l.dl) * ln(nd.docs / d.df) AS tfidf
      FROM c JOIN l ON c.community = l.community JOIN d ON c.term = d.term CROSS JOIN nd)
SELECT community, rank, term, tfidf FROM (
  SELECT *, row_number() OVER (PARTITION BY community ORDER BY tfidf DESC, term ASC) AS rank FROM s)
WHERE rank <= 10
""")

SEARCH_POSTS_SQL = with_posts(f"""
, t AS (SELECT community, unnest({_WORDS.format(c='title')}) AS term FROM posts),
s AS (SELECT community AS search, term FROM t WHERE term <> '' GROUP BY community, term
      QUALIFY row_number() OVER (PARTITION BY community ORDER BY count(*) DESC, term ASC) <= 3),
p AS (SELECT id, list_filter({_WORDS.format(c='title')} || {_WORDS.format(c='text')}, lambda x: x <> '') AS words FROM posts),
a AS (SELECT count(*) AS posts, avg(len(words)) AS mean_words FROM p),
f AS (SELECT id, words, term, count(*) AS f FROM (SELECT id, len(words) AS words, unnest(words) AS term FROM p)
      GROUP BY id, words, term),
n AS (SELECT term, count(*) AS n FROM f GROUP BY term),
r AS (SELECT search, id, round(sum(ln(1 + (posts - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * words / mean_words)), 6)
             AS score
      FROM s JOIN n USING (term) JOIN f USING (term) CROSS JOIN a GROUP BY search, id)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY score DESC, id ASC) AS rank, id, score FROM r
QUALIFY rank <= 10
""")

POST_DASHBOARD_SQL = with_posts("""
, d AS (
  SELECT upper(community) AS community, username, score,
    CASE WHEN "timestamp" BETWEEN -62135596800000 AND 253402300799999
         THEN DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER) END AS day,
    CASE regexp_extract(url, '^https://forum\\.example/c/[^/]+/comments/([^/]+)/', 1)
         WHEN '' THEN 'link' WHEN rowkey THEN 'self' ELSE 'crosspost' END AS kind
  FROM typed)
SELECT concat_ws(',', CASE WHEN grouping(community) = 0 THEN 'community' END, CASE WHEN grouping(day) = 0 THEN 'day' END,
                 CASE WHEN grouping(kind) = 0 THEN 'kind' END) AS grouped_by,
       community, day, kind, count(*) AS posts,
       count(DISTINCT username) FILTER (WHERE username <> '[deleted]') AS authors, median(score) AS median_score
FROM d GROUP BY CUBE (community, day, kind) HAVING count(*) > 0
""")

RECOMMEND_COMMUNITIES_SQL = with_posts("""
, m AS (SELECT DISTINCT username, upper(community) AS community FROM posts WHERE username <> '[deleted]'),
n AS (SELECT community, count(*) AS authors FROM m GROUP BY community),
s AS (SELECT a.community AS mine, b.community AS other, count(*) / sqrt(any_value(na.authors) * any_value(nb.authors)) AS similarity
      FROM m a JOIN m b ON a.username = b.username AND a.community <> b.community
      JOIN n na ON na.community = a.community JOIN n nb ON nb.community = b.community GROUP BY 1, 2),
r AS (SELECT username, other AS community, round(sum(similarity), 9) AS score
      FROM m JOIN s ON mine = m.community GROUP BY username, other)
SELECT username, row_number() OVER (PARTITION BY username ORDER BY score DESC, community ASC) AS rank, community, score
FROM r ANTI JOIN m USING (username, community) WHERE score > 0
QUALIFY rank <= 3
""")
