"""DuckDB SQL stating what the listing jobs return (tables registered as views)."""

_ALLOWED = """
t AS (SELECT upper(name) AS ck, min(page_size) AS ps FROM tracked_communities GROUP BY 1),
r AS (SELECT DISTINCT * FROM listings WHERE upper(community) IN (SELECT ck FROM t)),
b AS (SELECT poll_id, upper(community) AS listing, id, max(score) AS score FROM r GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY poll_id, listing ORDER BY score DESC, id ASC) AS rank FROM b),
top AS (SELECT poll_id, listing AS community, rank, id, score FROM k JOIN t ON k.listing = t.ck WHERE rank <= ps)
"""

FILTER_TRACKED_COMMUNITIES_SQL = """
SELECT * FROM listings
WHERE upper(community) IN (SELECT upper(name) FROM tracked_communities)
"""

NORMALIZE_SUBMISSIONS_SQL = """
SELECT poll_id, id, title, selftext AS text, url, community, author AS username,
       CAST(epoch_us(created) // 1000 AS VARCHAR) AS "timeStamp", CAST(score AS VARCHAR) AS score
FROM listings
"""

TOP_POSTS_PER_COMMUNITY_SQL = "WITH " + _ALLOWED + "SELECT * FROM top"

TIME_IN_TOP_SQL = "WITH " + _ALLOWED + """
SELECT community, id, count(*) AS polls, min(poll_id) AS first_poll, max(poll_id) AS last_poll,
       min(rank) AS best_rank
FROM top GROUP BY community, id
"""

LISTING_CHURN_SQL = "WITH " + _ALLOWED + """,
sz AS (SELECT community, poll_id, count(*) AS n,
              lag(poll_id) OVER (PARTITION BY community ORDER BY poll_id) AS prev_poll,
              lag(count(*)) OVER (PARTITION BY community ORDER BY poll_id) AS prev_n
       FROM top GROUP BY community, poll_id),
st AS (SELECT a.community, a.poll_id, count(*) AS stayed
       FROM top a JOIN sz ON a.community = sz.community AND a.poll_id = sz.poll_id
       JOIN top b ON b.community = a.community AND b.poll_id = sz.prev_poll AND b.id = a.id
       GROUP BY a.community, a.poll_id)
SELECT sz.community, sz.poll_id, n - coalesce(stayed, 0) AS entered, prev_n - coalesce(stayed, 0) AS "left",
       coalesce(stayed, 0) AS stayed
FROM sz LEFT JOIN st ON sz.community = st.community AND sz.poll_id = st.poll_id
WHERE prev_poll IS NOT NULL
"""

INCOMPLETE_POLLS_SQL = """
WITH t AS (SELECT upper(name) AS ck, min(page_size) AS ps FROM tracked_communities GROUP BY 1),
p AS (SELECT DISTINCT poll_id FROM listings),
c AS (SELECT poll_id, upper(community) AS ck, count(DISTINCT id) AS listed FROM listings GROUP BY ALL)
SELECT p.poll_id, t.ck AS community, coalesce(c.listed, 0) AS listed
FROM p CROSS JOIN t LEFT JOIN c ON c.poll_id = p.poll_id AND c.ck = t.ck
WHERE coalesce(c.listed, 0) < t.ps
"""

# White space as Unicode defines it, for collapsing runs in titles.
_WS = "[\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"

REPOST_TITLES_SQL = f"""
WITH ti AS (SELECT id, max(title) AS title FROM listings GROUP BY id),
n AS (SELECT id, regexp_replace(regexp_replace(lower(title), '{_WS}', ' ', 'g'), '^ | $', '', 'g') AS title_norm FROM ti),
c AS (SELECT DISTINCT id, upper(community) AS c FROM listings)
SELECT title_norm, count(DISTINCT n.id) AS posts, count(DISTINCT c.c) AS communities
FROM n JOIN c ON n.id = c.id
GROUP BY title_norm HAVING count(DISTINCT n.id) >= 2
"""

CROSSPOST_ROOTS_SQL = """
WITH RECURSIVE u AS (SELECT id, max(url) AS url FROM listings GROUP BY id),
ln AS (SELECT id, regexp_extract(url, '^https://forum\\.example/c/[^/]+/comments/([^/]+)/', 1) AS target FROM u),
links AS (SELECT ln.id, ln.target FROM ln JOIN u ON u.id = ln.target WHERE ln.target <> '' AND ln.target <> ln.id),
walk(id, cur, depth, path) AS (
  SELECT id, target, 1, [id] FROM links
  UNION ALL
  SELECT w.id, l.target, w.depth + 1, list_append(w.path, w.cur)
  FROM walk w JOIN links l ON l.id = w.cur
  WHERE NOT list_contains(w.path, w.cur)
),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY id ORDER BY depth DESC) = 1)
SELECT id,
       CASE WHEN cur IN (SELECT id FROM links) THEN NULL ELSE cur END AS root_id,
       CASE WHEN cur IN (SELECT id FROM links) THEN NULL ELSE depth END AS depth
FROM last
"""

STORY_SPREAD_SQL = f"""
WITH RECURSIVE u AS (SELECT id, max(url) AS url, max(title) AS title, min(created) AS created FROM listings GROUP BY id),
n AS (SELECT id, regexp_replace(regexp_replace(lower(title), '{_WS}', ' ', 'g'), '^ | $', '', 'g') AS title_norm FROM u),
linked AS (
  SELECT a.id AS a, b.id AS b FROM n a JOIN n b ON a.title_norm = b.title_norm AND a.title_norm <> '' AND a.id <> b.id
  UNION SELECT u.id, t.id FROM u JOIN u t
    ON t.id = regexp_extract(u.url, '^https://forum\\.example/c/[^/]+/comments/([^/]+)/', 1) AND t.id <> u.id
),
both_ways AS (SELECT a, b FROM linked UNION SELECT b, a FROM linked),
reach AS (SELECT a, b FROM both_ways UNION SELECT r.a, l.b FROM reach r JOIN both_ways l ON l.a = r.b),
member AS (SELECT a AS id, least(a, min(b)) AS story FROM reach GROUP BY a)
SELECT arg_min(m.id, {{'c': u.created, 'i': m.id}}) AS original_id, min(u.created) AS first_created, count(*) AS posts,
       any_value(c.communities) AS communities
FROM member m JOIN u ON u.id = m.id
JOIN (SELECT story, count(DISTINCT upper(community)) AS communities
      FROM member JOIN listings ON listings.id = member.id GROUP BY story) c ON c.story = m.story
GROUP BY m.story
"""

_RAW_MEMBERS = ["id", "title", "selftext", "url", "community", "author", "created_utc", "score"]

DECODE_RAW_SUBMISSIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM api_payloads),
j AS (SELECT *, CASE WHEN json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT'
                     THEN payload END AS jp FROM p),
o AS (SELECT *, coalesce(""" + " AND ".join(
    f"coalesce(json_type(jp, '$.{m}') <> 'NULL', false)" for m in _RAW_MEMBERS) + """, false) AS ok FROM j)
SELECT fetched_at, requested_as, ok AS accepted,
       CASE WHEN ok THEN json_extract_string(jp, '$.id') END AS id,
       CASE WHEN ok THEN json_extract_string(jp, '$.title') END AS title,
       CASE WHEN ok THEN json_extract_string(jp, '$.selftext') END AS text,
       CASE WHEN ok THEN json_extract_string(jp, '$.url') END AS url,
       CASE WHEN ok THEN json_extract_string(jp, '$.community') END AS community,
       CASE WHEN ok THEN json_extract_string(jp, '$.author') END AS username,
       CASE WHEN ok THEN CAST(CAST(round(CAST(json_extract_string(jp, '$.created_utc') AS DECIMAL(24, 6)) * 1000)
                                   AS BIGINT) AS VARCHAR) END AS "timeStamp",
       CASE WHEN ok THEN json_extract_string(jp, '$.score') END AS score
FROM o
"""
