"""DuckDB reference SQL for the network queries with exact results. Suitable for small graphs only."""

from tallywatch.plans.shared_sql import SEGMENTS_SQL

_LINKS = """
links AS MATERIALIZED (
    SELECT user_id, receiver_id, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS part
    FROM message_actions WHERE user_id <> receiver_id GROUP BY 1, 2)"""

CONTACT_COMPONENTS = f"""
WITH RECURSIVE {_LINKS},
mutual AS (SELECT user_id, receiver_id FROM links INTERSECT SELECT receiver_id, user_id FROM links),
connected(user_id, member) AS (
    SELECT user_id, user_id FROM mutual
    UNION SELECT receiver_id, member FROM connected JOIN mutual USING (user_id))
SELECT *
FROM (SELECT user_id, count(*) AS contacts FROM mutual GROUP BY 1)
JOIN (SELECT user_id, min(member) AS component_id, count(*) AS component_size FROM connected GROUP BY 1)
    USING (user_id)
"""

BROADCAST_REACH = f"""
WITH RECURSIVE {_LINKS},
origin AS (SELECT user_id FROM links GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 1),
reached(user_id, origin_id, hops) USING KEY (user_id) AS (
    SELECT user_id, user_id, 0 FROM origin
    UNION ALL
    SELECT DISTINCT receiver_id, origin_id, hops + 1 FROM reached JOIN links USING (user_id)
    WHERE receiver_id NOT IN (SELECT user_id FROM recurring.reached))
SELECT * FROM reached
"""

_RANK_ITERATION = """
ranks_{n} AS MATERIALIZED (
    SELECT user_id, sends,
           (0.15 + 0.85 * sum(if(sends, 0, influence)) OVER ()) / count(*) OVER ()
               + 0.85 * coalesce(received, 0) AS influence
    FROM ranks_{previous} LEFT JOIN (
        SELECT receiver_id AS user_id, sum(influence * part) AS received
        FROM links JOIN ranks_{previous} USING (user_id) GROUP BY 1) USING (user_id))"""

USER_INFLUENCE_RANK = f"""
WITH {_LINKS},
ranks_0 AS (
    SELECT user_id, user_id IN (SELECT user_id FROM links) AS sends, 1 / count(*) OVER () AS influence
    FROM (SELECT user_id FROM links UNION SELECT receiver_id FROM links)),
{",".join(_RANK_ITERATION.format(n=n, previous=n - 1) for n in range(1, 21))}
SELECT user_id, influence FROM ranks_20
"""

MESSAGE_FLOW_BY_SEGMENT = f"""
WITH latest AS (
    FROM feed_actions
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY time DESC, os DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST) = 1),
members AS (SELECT user_id, dimension, dimension_value FROM latest, {SEGMENTS_SQL}),
flows AS (
    SELECT d.dimension, coalesce(s.dimension_value, 'unknown') AS sender_value,
           coalesce(r.dimension_value, 'unknown') AS receiver_value,
           count(*) AS messages, count(DISTINCT (m.user_id, m.receiver_id)) AS pairs
    FROM message_actions m
    JOIN (VALUES ('os'), ('gender'), ('age')) AS d(dimension) ON m.user_id <> m.receiver_id
    LEFT JOIN members s ON s.user_id = m.user_id AND s.dimension = d.dimension
    LEFT JOIN members r ON r.user_id = m.receiver_id AND r.dimension = d.dimension
    GROUP BY 1, 2, 3)
SELECT *, messages * sum(messages) OVER (PARTITION BY dimension)
          / sum(messages) OVER (PARTITION BY dimension, sender_value)
          / sum(messages) OVER (PARTITION BY dimension, receiver_value) AS affinity
FROM flows
"""
