"""Reference SQL for the batch queries, in DuckDB's dialect.

Each constant states in plain SQL what one query returns, over the raw input
tables registered as views under their own names (follow_lines, pair_lines,
friend_lists, start_lines, seen_keys, reach_requests). The test suite runs
them in DuckDB next to the Spark queries and compares the results as bags.
They are written independently of the Spark code: joins and recursive CTEs
instead of aggregations and versioned loops.

Queries that take parameters are stated for the defaults of the matching
Spark functions: source user 41, hops 3, seed 42.
"""

from __future__ import annotations

# An id: optional sign and ASCII digits, ASCII white space around it.
_ID = r"'^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*$'"


def _parse(expr: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({expr}, {_ID}, 1), '') AS BIGINT)"


# Valid follow rows of follow_lines.
FOLLOWS = f"""
follows AS (
  SELECT source_file, line_no, src, dst FROM (
    SELECT source_file, line_no, strpos(value, ',') > 0 AS has_sep,
           {_parse("split_part(value, ',', 1)")} AS src,
           {_parse("split_part(value, ',', 2)")} AS dst
    FROM follow_lines)
  WHERE has_sep AND src IS NOT NULL AND dst IS NOT NULL),
dfollows AS (SELECT DISTINCT src, dst FROM follows),
mutual AS (
  SELECT a.src, a.dst FROM dfollows a JOIN dfollows b ON a.src = b.dst AND a.dst = b.src
  WHERE a.src <= a.dst),
graph AS (
  SELECT src, dst FROM mutual WHERE src <> dst
  UNION SELECT dst, src FROM mutual WHERE src <> dst)
"""


def _pairs(mode: str) -> str:
    fields = "len(string_split(regexp_replace(value, '\t+$', ''), chr(9)))"
    keep = f"{fields} = 2" if mode == "drop" else f"{fields} >= 2"
    stripped = "regexp_replace(value, '\t+$', '')"
    return f"""
pairs AS (
  SELECT source_file, line_no, src, dst FROM (
    SELECT source_file, line_no, {keep} AS shape_ok,
           {_parse(f"split_part({stripped}, chr(9), 1)")} AS src,
           {_parse(f"split_part({stripped}, chr(9), 2)")} AS dst
    FROM pair_lines)
  WHERE shape_ok AND src IS NOT NULL AND dst IS NOT NULL)
"""


START = f"""
starts AS (
  SELECT source_file, line_no, {_parse("value")} AS id FROM start_lines
  WHERE {_parse("value")} IS NOT NULL),
seeds AS (SELECT DISTINCT id FROM starts)
"""

SEEN = f"""
seen AS (SELECT DISTINCT {_parse("row_key")} AS id FROM seen_keys WHERE {_parse("row_key")} IS NOT NULL)
"""

LISTS = f"""
entries AS (
  SELECT {_parse("row_key")} AS id, {_parse("item")} AS friend
  FROM (SELECT row_key, unnest(string_split(coalesce(friends, ''), ',')) AS item FROM friend_lists)),
keys AS (SELECT DISTINCT {_parse("row_key")} AS id FROM friend_lists WHERE {_parse("row_key")} IS NOT NULL),
lists AS (
  SELECT k.id, coalesce(list(e.friend ORDER BY e.friend) FILTER (WHERE e.friend IS NOT NULL), []) AS friends
  FROM keys k LEFT JOIN entries e ON e.id = k.id GROUP BY k.id),
ledges AS (SELECT DISTINCT id AS src, friend AS dst FROM entries WHERE id IS NOT NULL AND friend IS NOT NULL)
"""

PARSE_FOLLOW_LINES_SQL = f"WITH {FOLLOWS} SELECT source_file, line_no, src, dst FROM follows"
CANONICAL_PAIRS_SQL = f"WITH {FOLLOWS} SELECT least(src, dst) AS src, greatest(src, dst) AS dst FROM follows"
SYMMETRIZED_MUTUAL_PAIRS_SQL = f"WITH {FOLLOWS} SELECT src, dst FROM mutual UNION ALL SELECT dst, src FROM mutual"
DISTINCT_FOLLOWS_SQL = f"WITH {FOLLOWS} SELECT src, dst FROM dfollows"
ONE_WAY_FOLLOWS_SQL = f"""WITH {FOLLOWS}
SELECT a.src, a.dst FROM dfollows a
WHERE a.src <> a.dst AND NOT EXISTS (SELECT 1 FROM dfollows b WHERE b.src = a.dst AND b.dst = a.src)"""
MUTUAL_PAIRS_SQL = f"WITH {FOLLOWS} SELECT src, dst FROM mutual"
REPEATED_PAIRS_SQL = f"""WITH {FOLLOWS}, both_ways AS (
  SELECT src, dst FROM follows UNION ALL SELECT dst, src FROM follows)
SELECT src, dst FROM both_ways QUALIFY row_number() OVER (PARTITION BY src, dst) > 1"""
EDGE_TABLE_SQL = f"""WITH {FOLLOWS}, d AS (SELECT src, dst FROM mutual UNION SELECT dst, src FROM mutual)
SELECT printf('%08d', src) || '_' || printf('%08d', dst) AS edge_key, src, dst FROM d"""
UNDIRECTED_PAIR_ADJACENCY_SQL = f"""WITH {_pairs("fail")}, e AS (
  SELECT src, dst FROM pairs UNION ALL SELECT dst, src FROM pairs)
SELECT src AS id, list(dst ORDER BY dst) AS friends FROM e GROUP BY src"""
DIRECTED_PAIR_ADJACENCY_SQL = f"""WITH {_pairs("fail")}
SELECT src AS id, list(dst ORDER BY dst) AS friends FROM pairs GROUP BY src"""
ENCODED_MUTUAL_ADJACENCY_SQL = f"""WITH {FOLLOWS}, e AS (
  SELECT src, dst FROM mutual UNION ALL SELECT dst, src FROM mutual)
SELECT printf('%08d', src) AS row_key, string_agg(printf('%08d', dst), ',' ORDER BY dst) AS friends
FROM e GROUP BY src"""
DECODED_FRIEND_LISTS_SQL = f"WITH {LISTS} SELECT id, friends FROM lists"
LOOKED_UP_FRIENDS_SQL = f"""WITH {LISTS}, {START}
SELECT s.id, e.friend FROM starts s JOIN entries e ON e.id = s.id WHERE e.friend IS NOT NULL"""
ASYMMETRIC_ENTRIES_SQL = f"""WITH {LISTS}
SELECT e.src AS id, e.dst AS friend, e.dst IN (SELECT id FROM keys) AS has_row
FROM ledges e
WHERE e.src <> e.dst AND NOT EXISTS (SELECT 1 FROM ledges r WHERE r.src = e.dst AND r.dst = e.src)"""
FRIEND_COUNTS_SQL = f"""WITH {FOLLOWS}, users AS (SELECT src AS id FROM mutual UNION SELECT dst FROM mutual)
SELECT u.id, (SELECT count(*) FROM graph g WHERE g.src = u.id) AS friends,
       EXISTS (SELECT 1 FROM mutual m WHERE m.src = u.id AND m.dst = u.id) AS self_pair
FROM users u"""
FRIEND_COUNT_HISTOGRAM_SQL = f"""WITH fc AS ({FRIEND_COUNTS_SQL})
SELECT friends, count(*) AS users FROM fc GROUP BY friends"""
TOP_FRIEND_COUNTS_SQL = f"""WITH fc AS ({FRIEND_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY friends DESC, id) AS INTEGER) AS rank, id, friends
FROM fc ORDER BY friends DESC, id LIMIT 10"""
COMMON_FRIENDS_SQL = f"""WITH {FOLLOWS}
SELECT m.src, m.dst, (SELECT count(*) FROM graph a JOIN graph b ON a.dst = b.dst
                      WHERE a.src = m.src AND b.src = m.dst) AS common
FROM mutual m WHERE m.src < m.dst"""
FOLLOWER_COUNTS_SQL = f"""WITH {FOLLOWS}, users AS (SELECT src AS id FROM follows UNION SELECT dst FROM follows)
SELECT u.id,
  (SELECT count(DISTINCT src) FROM follows f WHERE f.dst = u.id AND f.src <> u.id) AS followers,
  (SELECT count(DISTINCT dst) FROM follows f WHERE f.src = u.id AND f.dst <> u.id) AS following
FROM users u"""
RECIPROCITY_SUMMARY_SQL = f"""WITH {FOLLOWS},
f AS (SELECT count(*) AS n FROM dfollows WHERE src <> dst),
m AS (SELECT count(*) AS n FROM mutual WHERE src <> dst)
SELECT f.n AS follows, m.n AS mutual_pairs, f.n - 2 * m.n AS one_way,
       CASE WHEN f.n = 0 THEN NULL ELSE 2.0 * m.n / f.n END AS reciprocity,
       (SELECT count(DISTINCT src) FROM follows WHERE src = dst) AS self_follows,
       (SELECT count(*) FROM follow_lines) - (SELECT count(*) FROM follows) AS malformed
FROM f, m"""
MALFORMED_LINES_SQL = f"""WITH {FOLLOWS}, {_pairs("drop")},
good AS (
  SELECT 'follow_lines' AS table_name, source_file, count(*) AS n FROM follows GROUP BY ALL
  UNION ALL SELECT 'pair_lines', source_file, count(*) FROM pairs GROUP BY ALL),
raw AS (
  SELECT 'follow_lines' AS table_name, source_file, value FROM follow_lines
  UNION ALL SELECT 'pair_lines', source_file, value FROM pair_lines)
SELECT r.table_name, r.source_file, count(*) AS lines,
       count(*) - coalesce(any_value(g.n), 0) AS malformed,
       count(*) FILTER (WHERE value IS NULL OR trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '') AS blank
FROM raw r LEFT JOIN good g USING (table_name, source_file)
GROUP BY r.table_name, r.source_file"""
DROP_MODE_PAIRS_SQL = f"WITH {_pairs('drop')} SELECT source_file, line_no, src, dst FROM pairs"
START_USERS_SQL = f"WITH {START} SELECT id FROM seeds"
NORMALIZED_SEEN_KEYS_SQL = f"""
SELECT {_parse("row_key")} AS id, min(cell_ts) AS marked_at, CAST(count(*) AS INTEGER) AS forms
FROM seen_keys WHERE {_parse("row_key")} IS NOT NULL GROUP BY 1"""
SEEN_COUNT_SQL = f"WITH {SEEN} SELECT count(*) AS seen FROM seen"
UNSEEN_START_USERS_SQL = f"WITH {START}, {SEEN} SELECT id FROM seeds EXCEPT SELECT id FROM seen"
MERGED_SEEN_SQL = f"WITH {START}, {SEEN} SELECT id FROM seeds UNION SELECT id FROM seen"
NEXT_FRONTIER_SQL = f"""WITH {LISTS}, {START}
SELECT DISTINCT dst AS id FROM ledges WHERE src IN (SELECT id FROM seeds)"""


def _walk(k: int, edges: str, seeds: str) -> str:
    return f"""walk(id, hop) AS (
  SELECT id, 0 FROM {seeds}
  UNION SELECT e.dst, w.hop + 1 FROM walk w JOIN {edges} e ON e.src = w.id WHERE w.hop < {k})"""


WALK_FRONTIER_SQL = f"""WITH RECURSIVE {LISTS}, {START}, {_walk(3, "ledges", "seeds")}
SELECT id FROM walk WHERE hop = 3"""
REACH_WITH_HOPS_SQL = f"""WITH RECURSIVE {LISTS}, {START}, {_walk(3, "ledges", "seeds")}
SELECT id, CAST(min(hop) AS INTEGER) AS hop FROM walk GROUP BY id"""
REACH_PER_SEED_SQL = f"""WITH RECURSIVE {LISTS}, {START},
each_walk(seed, id, hop) AS (
  SELECT id, id, 0 FROM seeds
  UNION SELECT w.seed, e.dst, w.hop + 1 FROM each_walk w JOIN ledges e ON e.src = w.id WHERE w.hop < 3)
SELECT seed, count(DISTINCT id) AS reached FROM each_walk GROUP BY seed"""
RESUMED_REACH_SQL = f"""WITH RECURSIVE {LISTS}, {START}, {SEEN}, {_walk(2, "ledges", "seeds")}
SELECT id FROM walk UNION SELECT id FROM seen"""
REACH_COUNT_SQL = f"""WITH RECURSIVE {FOLLOWS}, {_walk(3, "graph", "(SELECT CAST(41 AS BIGINT) AS id)")}
SELECT count(DISTINCT id) AS reached FROM walk"""
HOP_HISTOGRAM_SQL = f"""WITH RECURSIVE {FOLLOWS}, {_walk(6, "graph", "(SELECT CAST(41 AS BIGINT) AS id)")},
firsts AS (SELECT id, min(hop) AS hop FROM walk GROUP BY id),
hops AS (SELECT CAST(range AS INTEGER) AS hop FROM range(0, 7))
SELECT h.hop, count(f.id) AS users,
       sum(count(f.id)) OVER (ORDER BY h.hop) AS reached
FROM hops h LEFT JOIN firsts f ON f.hop = h.hop GROUP BY h.hop"""
DISTANCE_SQL = f"""WITH RECURSIVE {FOLLOWS}, {_walk(6, "graph", "(SELECT CAST(41 AS BIGINT) AS id)")}
SELECT CAST(41 AS BIGINT) AS a, CAST(12 AS BIGINT) AS b,
       CAST((SELECT min(hop) FROM walk WHERE id = 12) AS INTEGER) AS hops"""
NEIGHBORS_SQL = f"""WITH {_pairs("drop")}
SELECT dst AS id FROM pairs WHERE src = 12 UNION SELECT src FROM pairs WHERE dst = 12"""
CLOSURE_ROUND_SQL = f"""WITH {_pairs("drop")},
d AS (SELECT DISTINCT src, dst FROM pairs),
closed AS (
  SELECT src, dst FROM d
  UNION ALL SELECT 12, a.dst FROM d a JOIN d b ON a.src = b.src AND b.dst = 12 WHERE a.dst <> 12)
SELECT src, dst FROM closed UNION ALL SELECT dst, src FROM closed"""
CLOSURE_CHAIN_SQL = f"""WITH RECURSIVE {FOLLOWS}, {_walk(3, "graph", "(SELECT CAST(41 AS BIGINT) AS id)")}
SELECT DISTINCT id FROM walk WHERE id <> 41
UNION SELECT src FROM mutual WHERE src = 41 AND dst = 41"""
VALID_REQUESTS_SQL = f"""
SELECT request_id, {_parse("source_key")} AS source, hops,
       lower(trim(method, ' ' || chr(9) || chr(10) || chr(13))) AS method, requested_at
FROM reach_requests
WHERE {_parse("source_key")} IS NOT NULL AND hops IS NOT NULL AND hops >= 0
  AND lower(trim(method, ' ' || chr(9) || chr(10) || chr(13))) IN ('lookup', 'closure')"""
REQUEST_ANSWERS_SQL = f"""WITH RECURSIVE {FOLLOWS}, req AS ({VALID_REQUESTS_SQL}),
want AS (
  SELECT source, max(CASE WHEN method = 'closure' THEN hops + 1 ELSE hops END) AS depth
  FROM req GROUP BY source),
each_walk(seed, id, hop, depth) AS (
  SELECT source, source, 0, depth FROM want
  UNION SELECT w.seed, e.dst, w.hop + 1, w.depth FROM each_walk w JOIN graph e ON e.src = w.id
  WHERE w.hop < w.depth),
firsts AS (SELECT seed, id, min(hop) AS hop FROM each_walk GROUP BY seed, id)
SELECT r.request_id, r.source, r.hops, r.method,
  CASE WHEN r.method = 'lookup'
       THEN (SELECT count(*) FROM firsts f WHERE f.seed = r.source AND f.hop <= r.hops)
       ELSE (SELECT count(*) FROM firsts f WHERE f.seed = r.source AND f.hop BETWEEN 1 AND r.hops + 1)
            + (SELECT count(*) FROM mutual m WHERE m.src = r.source AND m.dst = r.source)
  END AS reached
FROM req r"""
KEYED_SAMPLE_SQL = f"""WITH {FOLLOWS},
drawn AS (
  SELECT src, dst, md5(concat_ws(':', 42, source_file, line_no,
                row_number() OVER (PARTITION BY source_file, line_no))) AS h
  FROM follows)
SELECT src, dst FROM drawn WHERE CAST(('0x' || substr(h, 1, 8)) AS BIGINT) < 0.1 * 4294967296"""
RANDOM_PICKS_SQL = f"""WITH {FOLLOWS},
drawn AS (
  SELECT src, md5(concat_ws(':', 42, source_file, line_no,
                row_number() OVER (PARTITION BY source_file, line_no))) AS h
  FROM follows)
SELECT CAST(row_number() OVER (ORDER BY h) AS INTEGER) AS pick, src AS id FROM drawn ORDER BY h LIMIT 5"""


# ------------------------------------------------------------ follow events

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

# Clean events: one row per event_id, action trimmed and lower-cased.
EVENTS = f"""
clean AS (
  SELECT event_id, src_user, dst_user, lower(trim(action, {_WS})) AS action, event_time, ingest_time, client
  FROM (SELECT DISTINCT ON (event_id) * FROM follow_events)
  WHERE dst_user IS NOT NULL AND lower(trim(action, {_WS})) IN ('follow', 'unfollow')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY src_user, dst_user
                               ORDER BY event_time DESC, ingest_time DESC, event_id DESC) AS rn
  FROM clean),
cur AS (SELECT src_user, dst_user, event_time AS followed_at FROM ranked WHERE rn = 1 AND action = 'follow'),
mp AS (
  SELECT a.src_user AS src, a.dst_user AS dst, greatest(a.followed_at, b.followed_at) AS since
  FROM cur a JOIN cur b ON a.src_user = b.dst_user AND a.dst_user = b.src_user
  WHERE a.src_user <= a.dst_user)
"""

CLEAN_EVENTS_SQL = f"WITH {EVENTS} SELECT event_id, src_user, dst_user, action, event_time, ingest_time, client FROM clean"
CURRENT_FOLLOWS_SQL = f"WITH {EVENTS} SELECT src_user, dst_user, followed_at FROM cur"
FOLLOWS_AS_OF_SQL = f"""WITH {EVENTS}, before AS (
  SELECT *, row_number() OVER (PARTITION BY src_user, dst_user
                               ORDER BY event_time DESC, ingest_time DESC, event_id DESC) AS k
  FROM clean WHERE event_time <= TIMESTAMPTZ '2026-03-01 00:00:00+00')
SELECT src_user, dst_user, event_time AS followed_at FROM before WHERE k = 1 AND action = 'follow'"""
LATE_EVENTS_SQL = f"""WITH {EVENTS}
SELECT event_id, src_user, dst_user, event_time, ingest_time,
       CAST(floor((epoch_us(ingest_time) - epoch_us(event_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM clean WHERE epoch_us(ingest_time) - epoch_us(event_time) > 7200000000"""
FOLLOW_SNAPSHOT_SQL = f"WITH {EVENTS} SELECT src_user::VARCHAR || ',' || dst_user::VARCHAR AS value FROM cur"
CURRENT_MUTUAL_PAIRS_SQL = f"WITH {EVENTS} SELECT src, dst, since FROM mp"
CURRENT_FOLLOWER_COUNTS_SQL = f"""WITH {EVENTS}, users AS (SELECT src_user AS id FROM cur UNION SELECT dst_user FROM cur)
SELECT u.id,
  (SELECT count(*) FROM cur c WHERE c.dst_user = u.id AND c.src_user <> u.id) AS followers,
  (SELECT count(*) FROM cur c WHERE c.src_user = u.id AND c.dst_user <> u.id) AS following
FROM users u"""
HOURLY_FOLLOWS_SQL = f"""WITH {EVENTS}
SELECT dst_user, date_trunc('hour', event_time) AS window_start, count(*) AS follows,
       count(DISTINCT src_user) AS followers
FROM clean WHERE action = 'follow' GROUP BY ALL"""
DAILY_NEW_MUTUALS_SQL = f"""WITH {EVENTS},
directed AS (
  SELECT least(src_user, dst_user) AS a, greatest(src_user, dst_user) AS b,
         src_user = least(src_user, dst_user) AS forward, action, event_time, ingest_time, event_id
  FROM clean WHERE src_user <> dst_user),
states AS (
  SELECT a, b, event_time,
    last_value(CASE WHEN forward THEN action END IGNORE NULLS) OVER w AS last_ab,
    last_value(CASE WHEN NOT forward THEN action END IGNORE NULLS) OVER w AS last_ba
  FROM directed
  WINDOW w AS (PARTITION BY a, b ORDER BY event_time, ingest_time, event_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
flags AS (
  SELECT a, b, event_time, coalesce(last_ab = 'follow' AND last_ba = 'follow', false) AS mutual,
         row_number() OVER (PARTITION BY a, b ORDER BY event_time) AS pos
  FROM states),
marked AS (
  SELECT a, b, event_time, mutual,
         coalesce(lag(mutual) OVER (PARTITION BY a, b ORDER BY pos), false) AS before
  FROM flags)
SELECT CAST(event_time AS DATE) AS day, count(*) AS new_mutuals, count(DISTINCT (a, b)) AS pairs
FROM marked WHERE mutual AND NOT before GROUP BY 1"""
STREAM_ADJACENCY_SQL = f"""WITH {EVENTS}, ends AS (SELECT src AS id, dst AS friend FROM mp UNION SELECT dst, src FROM mp)
SELECT id, list(friend ORDER BY friend) AS friends FROM ends GROUP BY id"""
WATCHED_REACH_SQL = f"""WITH RECURSIVE {EVENTS}, req AS ({VALID_REQUESTS_SQL}),
h AS (SELECT src, dst FROM mp WHERE src <> dst UNION SELECT dst, src FROM mp WHERE src <> dst),
want AS (SELECT source, max(hops) AS depth FROM req GROUP BY source),
each_walk(seed, id, hop, depth) AS (
  SELECT source, source, 0, depth FROM want
  UNION SELECT w.seed, e.dst, w.hop + 1, w.depth FROM each_walk w JOIN h e ON e.src = w.id WHERE w.hop < w.depth),
firsts AS (SELECT seed, id, min(hop) AS hop FROM each_walk GROUP BY seed, id)
SELECT r.request_id, r.source, r.hops,
       (SELECT count(*) FROM firsts f WHERE f.seed = r.source AND f.hop <= r.hops) AS reached
FROM req r"""


FRIEND_SUGGESTIONS_SQL = f"""WITH {FOLLOWS},
deg AS (SELECT src AS w, count(*) AS d FROM graph GROUP BY src),
paths AS (
  SELECT a.dst AS u, b.dst AS v, count(*) AS common
  FROM graph a JOIN graph b ON a.src = b.src
  WHERE a.dst <> b.dst AND a.src IN (SELECT w FROM deg WHERE d <= 1000)
  GROUP BY 1, 2),
fresh AS (SELECT * FROM paths p WHERE NOT EXISTS (SELECT 1 FROM graph g WHERE g.src = p.u AND g.dst = p.v)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY u ORDER BY common DESC, v) AS rank FROM fresh)
SELECT u AS id, v AS suggested, common, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10"""
TRIAL_REACH_SQL = f"""WITH RECURSIVE {FOLLOWS},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS copy FROM follows),
drawn AS (SELECT src, dst, md5(concat_ws(':', 42, source_file, line_no, copy)) AS h FROM numbered),
sample AS (SELECT DISTINCT src, dst FROM drawn WHERE CAST(('0x' || substr(h, 1, 8)) AS BIGINT) < 0.1 * 4294967296),
smutual AS (SELECT a.src, a.dst FROM sample a JOIN sample b ON a.src = b.dst AND a.dst = b.src),
picks AS (SELECT CAST(row_number() OVER (ORDER BY h) AS INTEGER) AS pick, src AS id FROM drawn ORDER BY h LIMIT 5),
each_walk(seed, id, hop) AS (
  SELECT DISTINCT id, id, 0 FROM picks
  UNION SELECT w.seed, e.dst, w.hop + 1 FROM each_walk w JOIN smutual e ON e.src = w.id WHERE w.hop < 3)
SELECT p.pick, p.id, (SELECT count(DISTINCT id) FROM each_walk w WHERE w.seed = p.id) AS reached FROM picks p"""
TWO_HOP_REACH_SQL = f"""WITH {FOLLOWS},
users AS (SELECT src AS id FROM mutual UNION SELECT dst FROM mutual),
ball AS (
  SELECT id AS u, id AS w FROM users
  UNION SELECT src, dst FROM graph
  UNION SELECT a.src, b.dst FROM graph a JOIN graph b ON a.dst = b.src)
SELECT u AS id, count(*) AS reached FROM ball GROUP BY u"""
TRIANGLES_SQL = f"""WITH cf AS ({COMMON_FRIENDS_SQL}),
ends AS (SELECT src AS id, common FROM cf UNION ALL SELECT dst, common FROM cf)
SELECT id, CAST(sum(common) / 2 AS BIGINT) AS triangles FROM ends GROUP BY id"""
FOLLOW_SKEW_SQL = f"""WITH {FOLLOWS}, per AS (SELECT dst AS id, count(*) AS lines FROM follows GROUP BY dst)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, id) AS INTEGER) AS rank, id, lines,
       lines / (SELECT count(*) FROM follows) AS share
FROM per ORDER BY lines DESC, id LIMIT 10"""


# ------------------------------------------------- upkeep of stored results

FRIEND_STORE_CHANGES_SQL = f"""WITH {FOLLOWS}, {LISTS},
wanted AS (SELECT src, dst FROM mutual UNION SELECT dst, src FROM mutual)
SELECT src AS id, dst AS friend, 'add' AS change FROM (SELECT * FROM wanted EXCEPT SELECT * FROM ledges)
UNION ALL
SELECT src, dst, 'remove' FROM (SELECT * FROM ledges EXCEPT SELECT * FROM wanted)"""
PERIODS = f"""{EVENTS},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY src_user, dst_user ORDER BY event_time, ingest_time, event_id) AS n FROM clean),
starts AS (
  SELECT a.* FROM numbered a LEFT JOIN numbered b ON b.src_user = a.src_user AND b.dst_user = a.dst_user AND b.n = a.n - 1
  WHERE a.action = 'follow' AND coalesce(b.action, 'unfollow') = 'unfollow'),
ends AS (
  SELECT s.event_id, s.src_user, s.dst_user, s.n, s.event_time, min(u.n) AS end_n
  FROM starts s LEFT JOIN numbered u
    ON u.src_user = s.src_user AND u.dst_user = s.dst_user AND u.n > s.n AND u.action = 'unfollow'
  GROUP BY ALL),
periods AS (
  SELECT e.event_id, e.src_user, e.dst_user,
    CAST(row_number() OVER (PARTITION BY e.src_user, e.dst_user ORDER BY e.n) AS INTEGER) AS period,
    e.event_time AS started_at, u.event_time AS ended_at
  FROM ends e LEFT JOIN numbered u ON u.src_user = e.src_user AND u.dst_user = e.dst_user AND u.n = e.end_n)"""
FOLLOW_PERIODS_SQL = f"WITH {PERIODS} SELECT src_user, dst_user, period, started_at, ended_at FROM periods"
FOLLOW_RETENTION_SQL = f"""WITH {PERIODS},
aged AS (
  SELECT coalesce(nullif(lower(trim(surface, {_WS})), ''), 'unknown') AS surface, ended_at IS NOT NULL AS over,
    (epoch_us(coalesce(ended_at, (SELECT max(event_time) FROM clean))) - epoch_us(started_at)) // 86400000000 AS age
  FROM periods LEFT JOIN follow_context USING (event_id)),
days AS (SELECT surface, CAST(unnest(range(max(age) + 1)) AS INTEGER) AS day FROM aged GROUP BY surface),
counted AS (
  SELECT surface, day, count(*) AS at_risk, count(*) FILTER (over AND age = day) AS ended
  FROM days JOIN aged USING (surface) WHERE age >= day GROUP BY surface, day)
SELECT surface, day, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY surface ORDER BY day) AS kept FROM counted"""
SIMILAR_AUDIENCES_SQL = f"""WITH {FOLLOWS},
fans AS (SELECT src AS fan, dst AS id FROM dfollows WHERE src <> dst),
sizes AS (SELECT id, count(*) AS size FROM fans GROUP BY id),
both_follow AS (SELECT x.id AS a, y.id AS b, count(*) AS shared FROM fans x JOIN fans y ON x.fan = y.fan AND x.id < y.id GROUP BY ALL)
SELECT a, b, shared, shared / (s.size + t.size - shared) AS similarity
FROM both_follow JOIN sizes s ON s.id = a JOIN sizes t ON t.id = b
WHERE shared >= 3 AND shared / (s.size + t.size - shared) >= 0.3"""
REFRESHED_FRIEND_GRAPH_SQL = f"""WITH {FOLLOWS}, {EVENTS},
known AS (
  SELECT src_user AS src, dst_user AS dst FROM cur
  UNION SELECT src, dst FROM dfollows d
  WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.src_user = d.src AND c.dst_user = d.dst)),
friends AS (SELECT a.src, a.dst FROM known a JOIN known b ON a.src = b.dst AND a.dst = b.src)
SELECT src AS id, list(dst ORDER BY dst) AS friends FROM friends GROUP BY src"""
NEW_REQUEST_ANSWERS_SQL = f"""WITH RECURSIVE {LISTS},
req AS (SELECT * FROM ({VALID_REQUESTS_SQL}) WHERE requested_at > TIMESTAMP '2026-02-15 00:00:00'),
around AS (SELECT src, dst FROM ledges UNION SELECT dst, src FROM ledges),
hops AS (
  SELECT 'lookup' AS method, src, dst FROM ledges UNION ALL SELECT 'closure', src, dst FROM around),
want AS (
  SELECT method, source, max(CASE WHEN method = 'closure' THEN hops + 1 ELSE hops END) AS depth FROM req GROUP BY ALL),
each_walk(method, seed, id, hop, depth) AS (
  SELECT method, source, source, 0, depth FROM want
  UNION SELECT w.method, w.seed, e.dst, w.hop + 1, w.depth
  FROM each_walk w JOIN hops e ON e.src = w.id AND e.method = w.method WHERE w.hop < w.depth),
firsts AS (SELECT method, seed, id, min(hop) AS hop FROM each_walk GROUP BY ALL)
SELECT r.request_id, r.source, r.hops, r.method,
  CASE WHEN r.method = 'lookup'
       THEN (SELECT count(*) FROM firsts f WHERE f.method = r.method AND f.seed = r.source AND f.hop <= r.hops)
       ELSE (SELECT count(*) FROM firsts f WHERE f.method = r.method AND f.seed = r.source AND f.hop BETWEEN 1 AND r.hops + 1)
            + (SELECT count(*) FROM ledges e WHERE e.src = r.source AND e.dst = r.source)
  END AS reached
FROM req r"""
NEW_FOLLOWS_SQL = f"""WITH {EVENTS},
made AS (SELECT * FROM clean WHERE action = 'follow' AND src_user <> dst_user),
firsts AS (
  SELECT DISTINCT ON (least(src_user, dst_user), greatest(src_user, dst_user)) *
  FROM made ORDER BY least(src_user, dst_user), greatest(src_user, dst_user), event_time, ingest_time, event_id)
SELECT event_id, src_user, dst_user, event_time AS followed_at,
  EXISTS (SELECT 1 FROM made m WHERE m.src_user = f.dst_user AND m.dst_user = f.src_user
          AND m.event_time <= f.event_time + INTERVAL 7 DAY) AS returned,
  EXISTS (SELECT 1 FROM cur c WHERE c.src_user = f.src_user AND c.dst_user = f.dst_user)
  AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.src_user = f.dst_user AND c.dst_user = f.src_user) AS open
FROM firsts f"""


def _names_one(text: str) -> str:
    return f"{_parse(text)} IN (SELECT id FROM seeds)"


def _lines_to_forget(table: str) -> str:
    fields = "string_split_regex(value, '[,;\t]')"
    return f"""SELECT '{table}', count(*) FILTER (WHERE hit), 0, count(*) FILTER (WHERE NOT hit) FROM (
  SELECT len(list_intersect(list_transform({fields}, lambda x: {_parse("x")}), (SELECT list(id) FROM seeds))) > 0 AS hit FROM {table})"""


def _keys_to_forget(table: str, test: str) -> str:
    return f"SELECT '{table}', count(*) FILTER (WHERE hit), 0, count(*) FILTER (WHERE NOT hit) FROM (SELECT coalesce({test}, false) AS hit FROM {table})"


FORGOTTEN_USERS_SQL = f"""WITH {START},
gone AS (SELECT event_id FROM follow_events WHERE src_user IN (SELECT id FROM seeds) OR dst_user IN (SELECT id FROM seeds)),
lists AS (
  SELECT coalesce({_names_one("row_key")}, false) AS hit,
    coalesce(len(list_intersect(list_transform(string_split(friends, ','), lambda x: {_parse("x")}), (SELECT list(id) FROM seeds))) > 0, false) AS loses
  FROM friend_lists)
{_lines_to_forget("follow_lines")} UNION ALL {_lines_to_forget("pair_lines")}
UNION ALL SELECT 'friend_lists', count(*) FILTER (WHERE hit), count(*) FILTER (WHERE NOT hit AND loses), count(*) FILTER (WHERE NOT hit) FROM lists
UNION ALL {_keys_to_forget("seen_keys", _names_one("row_key"))}
UNION ALL {_keys_to_forget("reach_requests", _names_one("source_key"))}
UNION ALL {_keys_to_forget("follow_events", "event_id IN (SELECT event_id FROM gone)")}
UNION ALL {_keys_to_forget("follow_context", "event_id IN (SELECT event_id FROM gone)")}"""
