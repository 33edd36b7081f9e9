"""DuckDB reference queries for the exact results of ``tag_graph``."""

from tagtide.plans.shared_sql import TAGS

_GRAPH_CTES = f"""
    held AS MATERIALIZED (
        SELECT row_no, unnest(list_distinct({TAGS})) AS hashtag
        FROM (SELECT row_number() OVER () AS row_no, text FROM posts)),
    sized AS (SELECT *, count(*) OVER (PARTITION BY hashtag) AS holders FROM held),
    edges AS (
        SELECT a.hashtag AS src, b.hashtag AS dst, a.holders AS src_rows, b.holders AS dst_rows,
               count(*) AS weight
        FROM sized AS a JOIN sized AS b ON a.row_no = b.row_no AND a.hashtag <> b.hashtag
        GROUP BY ALL HAVING count(*) >= 3)"""

HASHTAG_PAIRS = f"""
    WITH {_GRAPH_CTES}
    SELECT src AS hashtag_a, dst AS hashtag_b, weight AS pair_count,
           weight * (SELECT count(DISTINCT row_no) FROM held) / (src_rows * dst_rows) AS lift
    FROM edges WHERE src < dst"""

HASHTAG_CLUSTERS = f"""
    WITH RECURSIVE {_GRAPH_CTES},
    strong AS (SELECT src, dst FROM edges WHERE 20 * weight >= src_rows + dst_rows - weight),
    reached(hashtag, member) AS (
        SELECT src, src FROM strong
        UNION
        SELECT hashtag, dst FROM reached JOIN strong ON src = member)
    SELECT hashtag, min(member) AS cluster_tag, count(*) AS cluster_size,
           (SELECT count(*) FROM strong WHERE src = hashtag) AS link_count
    FROM reached GROUP BY hashtag"""

WATCHLIST_EXPANSION = f"""
    WITH RECURSIVE {_GRAPH_CTES},
    reached(hashtag, hops, nearest_seed) USING KEY (hashtag) AS (
        SELECT DISTINCT src, 0, src FROM edges
        WHERE src <> '#' AND src IN (SELECT unnest(track) FROM subscriptions)
        UNION ALL
        SELECT dst, min(hops) + 1, min(nearest_seed) FROM reached JOIN edges ON src = hashtag
        WHERE dst NOT IN (SELECT hashtag FROM recurring.reached) GROUP BY dst)
    SELECT * FROM reached"""
