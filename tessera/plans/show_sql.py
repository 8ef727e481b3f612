"""Reference SQL (DuckDB dialect) stating what the show-graph jobs return.

A shared prefix of common table expressions rebuilds the loaded graph from the
raw feeds (registered as views under their table names); each constant selects
one job's result from it. Path queries list paths explicitly here, which is
fine at test sizes and is what the Spark jobs avoid.
"""

_GRAPH = """
ep AS (
  SELECT episode_id, title,
         CAST(TRY_CAST(nullif(trim(viewers), '') AS DECIMAL(38,12)) AS DOUBLE) AS viewers,
         date_aired, aired_ts, number_in_season, season,
         TRY_CAST(trunc(TRY_CAST(nullif(trim(rating), '') AS DECIMAL(38,12))) AS INTEGER) AS ranking
  FROM (SELECT *, row_number() OVER (PARTITION BY episode_id ORDER BY row_no) AS rn FROM episodes) WHERE rn = 1),
next_links AS (
  SELECT episode_id, next_episode_id FROM (
    SELECT episode_id, lead(episode_id) OVER (ORDER BY episode_id) AS next_episode_id FROM ep)
  WHERE next_episode_id IS NOT NULL),
gaps AS (
  SELECT n.episode_id, n.next_episode_id, a.title, b.title AS next_title,
         CAST(trunc((b.aired_ts - a.aired_ts) / 86400) AS BIGINT) AS days_wait,
         a.aired_ts AS t1, b.aired_ts AS t2, a.season, b.season AS next_season
  FROM next_links n JOIN ep a ON a.episode_id = n.episode_id JOIN ep b ON b.episode_id = n.next_episode_id),
app_pairs AS (
  SELECT "character", episode_id, row_no, actor FROM (
    SELECT *, row_number() OVER (PARTITION BY "character", episode_id ORDER BY row_no) AS rn
    FROM appearances WHERE "character" IS NOT NULL AND episode_id IN (SELECT episode_id FROM ep))
  WHERE rn = 1),
app AS (
  SELECT p."character", p.episode_id, c.actor FROM app_pairs p
  JOIN (SELECT "character", actor FROM (
          SELECT "character", actor, row_number() OVER (PARTITION BY "character" ORDER BY row_no DESC) AS rn
          FROM app_pairs) WHERE rn = 1) c USING ("character")),
topic_nodes AS (
  SELECT topic_id, topic FROM (
    SELECT topic_id, topic, row_number() OVER (PARTITION BY topic_id ORDER BY row_no) AS rn
    FROM episode_topics WHERE topic_id IS NOT NULL) WHERE rn = 1),
topic_edges AS (
  SELECT e.episode_id, e.topic_id, e.score, n.topic FROM (
    SELECT DISTINCT episode_id, topic_id, score FROM episode_topics
    WHERE topic_id IS NOT NULL AND score IS NOT NULL AND episode_id IN (SELECT episode_id FROM ep)) e
  JOIN topic_nodes n USING (topic_id)),
u AS (
  SELECT * FROM (SELECT DISTINCT * FROM users)
  WHERE user_id IN (SELECT user_id FROM (SELECT DISTINCT * FROM users) GROUP BY user_id HAVING count(*) = 1)),
fav AS (
  SELECT user_id, 'likes_episode' AS relation, fav_episode AS target_id,
         fav_episode NOT IN (SELECT episode_id FROM ep) AS target_is_stub
  FROM u WHERE fav_episode IS NOT NULL
  UNION ALL
  SELECT user_id, 'has_interest', fav_topic, fav_topic NOT IN (SELECT topic_id FROM topic_nodes)
  FROM u WHERE fav_topic IS NOT NULL),
stub_ep AS (SELECT DISTINCT target_id AS episode_id FROM fav WHERE relation = 'likes_episode' AND target_is_stub),
stub_topic AS (SELECT DISTINCT target_id AS topic_id FROM fav WHERE relation = 'has_interest' AND target_is_stub),
fr AS (
  SELECT DISTINCT id1, id2 FROM friendships
  WHERE id1 IN (SELECT user_id FROM u) AND id2 IN (SELECT user_id FROM u)),
refs AS (
  SELECT DISTINCT 'references' AS relation, referencing_episode_id AS episode_id, reference_text FROM episode_refs
  WHERE reference_text IS NOT NULL AND referencing_episode_id IN (SELECT episode_id FROM ep)
  UNION
  SELECT DISTINCT 'happened_in', referenced_episode_id, reference_text FROM episode_refs
  WHERE reference_text IS NOT NULL AND referenced_episode_id IN (SELECT episode_id FROM ep)),
ref_links AS (
  SELECT DISTINCT a.episode_id, b.episode_id AS referenced_episode_id
  FROM refs a JOIN refs b ON a.reference_text = b.reference_text
  WHERE a.relation = 'references' AND b.relation = 'happened_in'),
people AS (
  SELECT DISTINCT director AS person, 'directed' AS relation, episode_id FROM episodes
  WHERE director IS NOT NULL AND episode_id IN (SELECT episode_id FROM ep)
  UNION
  SELECT DISTINCT unnest(string_split(writers, ',')) AS person, 'wrote', episode_id FROM episodes
  WHERE writers IS NOT NULL AND episode_id IN (SELECT episode_id FROM ep)),
wrote AS (SELECT person AS writer, episode_id FROM people WHERE relation = 'wrote'),
p1 AS (SELECT id1 AS seed, id2 AS n1 FROM fr),
p2 AS (SELECT a.id1 AS seed, a.id2 AS n1, b.id2 AS n2 FROM fr a JOIN fr b ON a.id2 = b.id1
       WHERE NOT (a.id1 = b.id1 AND a.id2 = b.id2)),
p3 AS (SELECT p.seed, p.n1, p.n2, c.id2 AS n3 FROM p2 p JOIN fr c ON p.n2 = c.id1
       WHERE NOT (c.id1 = p.seed AND c.id2 = p.n1) AND NOT (c.id1 = p.n1 AND c.id2 = p.n2)),
paths13 AS (
  SELECT seed, n1 AS node, 1 AS hops FROM p1
  UNION ALL SELECT seed, n2, 2 FROM p2
  UNION ALL SELECT seed, n3, 3 FROM p3),
score AS (SELECT episode_id, viewers + (ranking // 10) AS score FROM ep)
"""


def _q(body: str) -> str:
    return "WITH " + _GRAPH + body


LOAD_EPISODES_SQL = _q("SELECT * FROM ep")
SEASON_LINKS_SQL = _q("SELECT episode_id, season FROM ep WHERE season IS NOT NULL")
NEXT_EPISODE_LINKS_SQL = _q("SELECT * FROM next_links")
LOAD_APPEARANCES_SQL = _q('SELECT "character", episode_id, actor FROM app')
LOAD_TOPICS_SQL = _q("SELECT * FROM topic_edges")
LOAD_USERS_SQL = _q("SELECT * FROM u")
LINK_USER_FAVORITES_SQL = _q("SELECT * FROM fav")
LOAD_FRIENDSHIPS_SQL = _q("SELECT * FROM fr")
LOAD_REFERENCES_SQL = _q("SELECT * FROM refs")
REFERENCE_EPISODE_LINKS_SQL = _q("SELECT * FROM ref_links")
LOAD_PEOPLE_SQL = _q("SELECT * FROM people")
ALL_NODES_SQL = _q("""
SELECT DISTINCT * FROM (
  SELECT 'episode' AS kind, CAST(episode_id AS VARCHAR) AS key FROM ep
  UNION ALL SELECT 'episode', CAST(episode_id AS VARCHAR) FROM stub_ep
  UNION ALL SELECT 'season', CAST(season AS VARCHAR) FROM ep WHERE season IS NOT NULL
  UNION ALL SELECT 'character', "character" FROM app
  UNION ALL SELECT 'topic', CAST(topic_id AS VARCHAR) FROM topic_nodes
  UNION ALL SELECT 'topic', CAST(topic_id AS VARCHAR) FROM stub_topic
  UNION ALL SELECT 'user', CAST(user_id AS VARCHAR) FROM u
  UNION ALL SELECT 'reference', reference_text FROM episode_refs WHERE reference_text IS NOT NULL
  UNION ALL SELECT 'person', person FROM people)
""")
DETACH_DELETE_USERS_SQL = _q("""
SELECT id1, id2 FROM fr
WHERE id1 NOT IN (SELECT user_id FROM u WHERE age IS NULL) AND id2 NOT IN (SELECT user_id FROM u WHERE age IS NULL)
""")
EPISODE_COUNT_SQL = _q("SELECT count(DISTINCT episode_id) AS episodes FROM ep")
EPISODE_LOOKUP_SQL = _q("SELECT episode_id, title, season, number_in_season, viewers FROM ep WHERE episode_id IN (6, 7)")
NEXT_ID_PAIRS_SQL = _q("""
SELECT a.episode_id, b.episode_id AS next_id, a.title, b.title AS next_title
FROM ep a JOIN ep b ON b.episode_id = a.episode_id + 1
""")
EPISODE_GAPS_SQL = _q("SELECT episode_id, next_episode_id, title, next_title, days_wait FROM gaps")
SAME_DAY_EPISODES_SQL = _q("SELECT episode_id, next_episode_id, title, next_title FROM gaps WHERE days_wait = 0")
LONGEST_SINGLE_GAP_SQL = _q("""
SELECT episode_id, next_episode_id, days_wait AS days FROM gaps
WHERE t1 IS NOT NULL AND t2 IS NOT NULL ORDER BY t2 - t1 DESC, episode_id LIMIT 1
""")
LONGEST_FIVE_EPISODE_SPAN_SQL = _q("""
SELECT a.episode_id AS first_id, f.next_episode_id AS last_id,
       CAST(trunc((eb.aired_ts - ea.aired_ts) / 86400) AS BIGINT) AS days
FROM next_links a JOIN next_links b ON b.episode_id = a.next_episode_id
JOIN next_links c ON c.episode_id = b.next_episode_id JOIN next_links d ON d.episode_id = c.next_episode_id
JOIN next_links f ON f.episode_id = d.next_episode_id
JOIN ep ea ON ea.episode_id = a.episode_id JOIN ep eb ON eb.episode_id = f.next_episode_id
WHERE ea.aired_ts IS NOT NULL AND eb.aired_ts IS NOT NULL
ORDER BY eb.aired_ts - ea.aired_ts DESC, a.episode_id LIMIT 1
""")
LONGEST_WAIT_BETWEEN_SEASONS_SQL = _q("""
SELECT episode_id, next_episode_id, season, next_season, days_wait FROM gaps
WHERE season IS NOT NULL AND next_season IS NOT NULL AND next_season > season AND days_wait IS NOT NULL
ORDER BY days_wait DESC, episode_id LIMIT 1
""")
EPISODES_PER_SEASON_SQL = _q("SELECT season, count(*) AS episodes FROM ep WHERE season IS NOT NULL GROUP BY season")
MOST_VIEWED_EPISODE_SQL = _q("""
SELECT episode_id, title, viewers FROM ep WHERE viewers IS NOT NULL ORDER BY viewers DESC, episode_id LIMIT 1
""")
MOST_REFERENCED_EPISODES_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY refs DESC, episode_id) AS INTEGER) AS rank,
       episode_id, season, number_in_season, title, refs AS "references"
FROM (SELECT e.*, (SELECT count(*) FROM refs r WHERE r.relation = 'happened_in' AND r.episode_id = e.episode_id)
             AS refs FROM ep e)
ORDER BY refs DESC, episode_id LIMIT 10
""")
NEVER_REFERENCED_EPISODES_SQL = _q("""
SELECT episode_id, title FROM ep
WHERE episode_id NOT IN (SELECT episode_id FROM refs WHERE relation = 'happened_in')
""")
REFERENCE_CHAIN_MATCHES_SQL = _q("""
SELECT a.episode_id, a.reference_text, b.episode_id AS other_episode_id
FROM refs a JOIN refs b ON a.reference_text = b.reference_text
WHERE a.relation = 'references' AND b.relation = 'happened_in'
""")
REACHABLE_EPISODES_SQL = "WITH RECURSIVE " + _GRAPH + """,
reach(episode_id, prerequisite_id) AS (
  SELECT episode_id, referenced_episode_id FROM ref_links
  UNION
  SELECT r.episode_id, l.referenced_episode_id FROM reach r JOIN ref_links l ON l.episode_id = r.prerequisite_id)
SELECT * FROM reach
"""
NEVER_COSTARRED_ACTORS_SQL = _q("""
SELECT DISTINCT "character", actor FROM app
WHERE "character" NOT IN (
  SELECT "character" FROM app WHERE episode_id IN (SELECT episode_id FROM app WHERE actor = 'Rena Calloway'))
""")
WRITER_TOPIC_COUNTS_SQL = _q("""
SELECT w.writer, t.topic, count(*) AS paths FROM wrote w JOIN topic_edges t USING (episode_id)
GROUP BY w.writer, t.topic
""")
COWRITER_TOPIC_PAIRS_SQL = _q("""
SELECT a.writer AS writer1, b.writer AS writer2, t.topic, count(*) AS paths
FROM wrote a JOIN wrote b ON a.episode_id = b.episode_id AND a.writer <> b.writer
JOIN topic_edges t ON t.episode_id = a.episode_id
GROUP BY a.writer, b.writer, t.topic
""")
EPISODES_WITH_MANY_WRITERS_SQL = _q("""
SELECT episode_id, count(DISTINCT writer) AS writers FROM wrote GROUP BY episode_id HAVING count(DISTINCT writer) > 2
""")
EPISODES_WITH_TOPIC_SQL = _q("""
SELECT h.episode_id,
  coalesce((SELECT list_sort(list(DISTINCT t.topic)) FROM topic_edges t
            WHERE t.episode_id = h.episode_id AND t.topic <> 'rooftop talks'), []) AS other_topics
FROM (SELECT DISTINCT episode_id FROM topic_edges WHERE topic = 'rooftop talks') h
""")
USER_INTEREST_NAMES_SQL = _q("""
SELECT u.user_id,
  coalesce((SELECT list_sort(list(n.topic)) FROM fav f JOIN topic_nodes n ON n.topic_id = f.target_id
            WHERE f.user_id = u.user_id AND f.relation = 'has_interest' AND n.topic IS NOT NULL), []) AS topics
FROM u
""")
TOPIC_INVERSE_WEIGHTS_SQL = _q("""
SELECT topic_id, any_value(topic) AS topic, count(*) AS edges,
       1.0 - count(*) / ((SELECT count(*) FROM ep) + (SELECT count(*) FROM stub_ep)) AS weight
FROM topic_edges GROUP BY topic_id
""")
SIMILAR_EPISODES_SQL = _q("""
SELECT seed_id, CAST(rank AS INTEGER) AS rank, title, shared, topics FROM (
  SELECT seed_id, title, shared, topics,
         row_number() OVER (PARTITION BY seed_id ORDER BY shared DESC, title) AS rank
  FROM (SELECT a.episode_id AS seed_id, eo.title, count(*) AS shared, list_sort(list(a.topic)) AS topics
        FROM topic_edges a JOIN topic_edges b ON a.topic_id = b.topic_id
             AND NOT (a.episode_id = b.episode_id AND a.score = b.score)
        JOIN ep eo ON eo.episode_id = b.episode_id
        GROUP BY a.episode_id, eo.title))
WHERE rank <= 10
""")
FRIEND_NEIGHBORS_SQL = _q("""
SELECT f.id1 AS user_id, f.id2 AS friend_id, u.nationality, u.age, u.fav_topic
FROM fr f JOIN u ON u.user_id = f.id2
""")
EXACT_HOP_PATHS_SQL = _q("SELECT seed AS seed_id, n2 AS user_id, count(*) AS paths FROM p2 GROUP BY seed, n2")
FRIEND_PATHS_WITHIN_HOPS_SQL = _q("""
SELECT seed AS seed_id, node AS user_id, CAST(hops AS INTEGER) AS hops, count(*) AS paths
FROM paths13 GROUP BY seed, node, hops
""")
PATH_TOPIC_LISTS_SQL = _q("""
SELECT [p.seed, p.n1, p.n2] AS path, [a.fav_topic, b.fav_topic, c.fav_topic] AS topics
FROM p2 p JOIN u a ON a.user_id = p.seed JOIN u b ON b.user_id = p.n1 JOIN u c ON c.user_id = p.n2
""")
FRIEND_TOPIC_HISTOGRAM_SQL = _q("""
SELECT f.id1 AS seed_id, u.fav_topic AS topic_id, count(*) AS friends
FROM fr f JOIN u ON u.user_id = f.id2 WHERE u.fav_topic IS NOT NULL GROUP BY f.id1, u.fav_topic
""")
TOP_FRIEND_TOPIC_SQL = _q("""
SELECT seed_id, topic_id, friends FROM (
  SELECT *, row_number() OVER (PARTITION BY seed_id ORDER BY friends DESC, topic_id) AS rn FROM (
    SELECT f.id1 AS seed_id, u.fav_topic AS topic_id, count(*) AS friends
    FROM fr f JOIN u ON u.user_id = f.id2 WHERE u.fav_topic IS NOT NULL GROUP BY f.id1, u.fav_topic))
WHERE rn = 1
""")
TOPIC_HISTOGRAM_BY_DEPTH_SQL = _q("""
SELECT p.seed AS seed_id, CAST(p.hops AS INTEGER) AS hops, u.fav_topic AS topic_id, count(*) AS paths,
       1.0 - count(*) / any_value(t.total) AS weight
FROM paths13 p JOIN u ON u.user_id = p.node
JOIN (SELECT seed, hops, count(*) AS total FROM paths13 WHERE hops <= 2 GROUP BY seed, hops) t
  ON t.seed = p.seed AND t.hops = p.hops
WHERE p.hops <= 2 AND u.fav_topic IS NOT NULL
GROUP BY p.seed, p.hops, u.fav_topic
""")
GLOBAL_TOP_FRIEND_TOPIC_SQL = _q("""
SELECT u.fav_topic AS topic_id, count(*) AS edges FROM fr f JOIN u ON u.user_id = f.id2
WHERE u.fav_topic IS NOT NULL GROUP BY u.fav_topic ORDER BY edges DESC, topic_id LIMIT 1
""")
FRIEND_TOPIC_WEIGHTS_SQL = _q("""
SELECT p.seed AS seed_id, u.fav_topic AS topic_id, count(*) AS paths, 1.0 - count(*) / any_value(t.total) AS weight
FROM paths13 p JOIN u ON u.user_id = p.node
JOIN (SELECT seed, count(*) AS total FROM paths13 GROUP BY seed) t ON t.seed = p.seed
WHERE u.fav_topic IS NOT NULL GROUP BY p.seed, u.fav_topic
""")
EPISODES_FOR_TOP_TOPIC_SQL = _q("""
SELECT t.seed_id, t.topic_id, e.episode_id FROM (
  SELECT seed_id, topic_id FROM (
    SELECT *, row_number() OVER (PARTITION BY seed_id ORDER BY friends DESC, topic_id) AS rn FROM (
      SELECT f.id1 AS seed_id, u.fav_topic AS topic_id, count(*) AS friends
      FROM fr f JOIN u ON u.user_id = f.id2 WHERE u.fav_topic IS NOT NULL GROUP BY f.id1, u.fav_topic))
  WHERE rn = 1) t
JOIN (SELECT topic_id, episode_id FROM (
        SELECT topic_id, episode_id, row_number() OVER (PARTITION BY topic_id ORDER BY episode_id) AS rn
        FROM (SELECT DISTINCT topic_id, episode_id FROM topic_edges)) WHERE rn <= 5) e USING (topic_id)
""")
FAVORITE_EPISODE_SCORES_SQL = _q("""
SELECT p.seed AS seed_id, CAST(p.hops AS INTEGER) AS hops, u.fav_episode AS episode_id, s.score
FROM paths13 p JOIN u ON u.user_id = p.node JOIN score s ON s.episode_id = u.fav_episode
WHERE p.hops <= 2
""")
RECOMMEND_EPISODES_SQL = "WITH " + _GRAPH + """,
w AS (
  SELECT p.seed, u.fav_topic AS topic_id, count(*) AS paths FROM paths13 p JOIN u ON u.user_id = p.node
  WHERE u.fav_topic IS NOT NULL GROUP BY p.seed, u.fav_topic),
chosen AS (SELECT seed, topic_id FROM (
  SELECT *, row_number() OVER (PARTITION BY seed ORDER BY paths DESC, topic_id) AS rn FROM w) WHERE rn = 1),
cand AS (
  SELECT DISTINCT p.seed, u.fav_episode AS episode_id FROM paths13 p JOIN u ON u.user_id = p.node
  JOIN chosen c ON c.seed = p.seed
  JOIN topic_edges t ON t.episode_id = u.fav_episode AND t.topic_id = c.topic_id)
SELECT seed_id, CAST(rank AS INTEGER) AS rank, episode_id, title FROM (
  SELECT c.seed AS seed_id, c.episode_id, e.title,
         row_number() OVER (PARTITION BY c.seed ORDER BY s.score DESC NULLS FIRST, c.episode_id) AS rank
  FROM cand c JOIN ep e USING (episode_id) JOIN score s USING (episode_id))
WHERE rank <= 5
"""
WEIGHTED_SIMILAR_EPISODES_SQL = "WITH " + _GRAPH + """,
w AS (
  SELECT topic_id, any_value(topic) AS topic,
         1.0 - count(*) / ((SELECT count(*) FROM ep) + (SELECT count(*) FROM stub_ep)) AS weight
  FROM topic_edges GROUP BY topic_id)
SELECT a.episode_id AS seed_id, b.episode_id, sum(w.weight) AS score,
       list_sort(list({'topic': w.topic, 'weight': w.weight})) AS topics
FROM topic_edges a JOIN topic_edges b ON a.topic_id = b.topic_id AND NOT (a.episode_id = b.episode_id AND a.score = b.score)
JOIN w ON w.topic_id = a.topic_id
GROUP BY a.episode_id, b.episode_id
"""
SUGGEST_FRIENDS_SMALL_SQL = "WITH " + _GRAPH + """,
p4 AS (SELECT p.seed, p.n1, p.n2, p.n3, d.id2 AS n4 FROM p3 p JOIN fr d ON p.n3 = d.id1
       WHERE NOT (d.id1 = p.seed AND d.id2 = p.n1) AND NOT (d.id1 = p.n1 AND d.id2 = p.n2)
         AND NOT (d.id1 = p.n2 AND d.id2 = p.n3)),
ends AS (SELECT seed, n2 AS f, 2 AS hops FROM p2 UNION ALL SELECT seed, n3, 3 FROM p3
         UNION ALL SELECT seed, n4, 4 FROM p4),
q AS (
  SELECT e.seed, e.f, e.hops FROM ends e JOIN u s ON s.user_id = e.seed JOIN u f ON f.user_id = e.f
  WHERE coalesce((s.nationality = f.nationality AND (f.age = s.age OR f.age = s.age + 3))
                 OR (f.fav_topic = s.fav_topic AND f.fav_episode = s.fav_episode
                     AND f.fav_character = s.fav_character), false))
SELECT seed AS seed_id, CAST(rank AS INTEGER) AS rank, f AS friend_id, CAST(hops AS INTEGER) AS hops FROM (
  SELECT *, row_number() OVER (PARTITION BY seed ORDER BY hops, f) AS rank FROM q) WHERE rank <= 4
"""

CAST_REGISTER_SQL = r"""
WITH r AS (
    SELECT character, episode_id, trim(regexp_replace(actor, '\s+', ' ', 'g')) AS name FROM appearances
    WHERE character IS NOT NULL AND episode_id IN (SELECT episode_id FROM episodes)),
spelled AS (
    SELECT lower(name) AS who, name FROM r WHERE name <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY who ORDER BY count(*) DESC, name) = 1)
SELECT character, any_value(s.name) AS actor, count(DISTINCT episode_id) AS episodes,
    min(episode_id) AS first_episode, max(episode_id) AS last_episode
FROM r JOIN spelled s ON lower(r.name) = s.who GROUP BY character, s.who
"""
