"""DuckDB reference SQL for the event queries."""

from tallywatch.plans.shared_sql import ACTION_COUNTS_SQL, BUCKET_SQL, EXPORT_CTES

EXPORT_INGEST = f"""
WITH {EXPORT_CTES}
SELECT line_id, status, try_cast(user_id AS BIGINT) AS user_id,
       try_cast(receiver_id AS BIGINT) AS receiver_id, try_cast(moment AS TIMESTAMP) AS time,
       if(is_feed, action, NULL) AS action, os, try_cast(gender AS INTEGER) AS gender,
       try_cast(age AS INTEGER) AS age, try_cast(post_id AS BIGINT) AS post_id
FROM parsed WHERE status = 'ok'
UNION ALL BY NAME SELECT line_id, status FROM parsed WHERE status <> 'ok'
"""

FEED_COMPACTION = """
SELECT user_id, time, action, os, gender, age, post_id, min(ingested_at) AS ingested_at, count(*) AS copies
FROM feed_actions GROUP BY ALL
"""

_COMMON_RULES = """
    ('null_user', user_id IS NULL), ('clock_ahead', time > ingested_at), ('clock_unset', year(time) < 2000)"""

EVENT_QUALITY_PROFILE = f"""
WITH checks AS (
    SELECT 'feed' AS source, ingested_at, rule, fails
    FROM feed_actions, LATERAL (VALUES {_COMMON_RULES},
        ('odd_action', coalesce(action, '') NOT IN ('view', 'like')),
        ('missing_attribute', coalesce(os, '') = '' OR gender IS NULL OR age IS NULL),
        ('odd_age', age < 1 OR age > 110)) AS rules(rule, fails)
    UNION ALL
    SELECT 'messenger', ingested_at, rule, fails
    FROM message_actions, LATERAL (VALUES {_COMMON_RULES},
        ('null_receiver', receiver_id IS NULL), ('to_self', user_id = receiver_id)) AS rules(rule, fails))
SELECT source, ingested_at::DATE AS arrival_date, rule, count(*) AS total_rows,
       count(*) FILTER (fails) AS failed_rows
FROM checks GROUP BY ALL
"""

LATE_ARRIVAL_AUDIT = f"""
SELECT source, time::DATE AS event_date, count(*) AS total_rows,
       count(*) FILTER (ingested_at > {BUCKET_SQL} + INTERVAL 15 MINUTE) AS after_bucket,
       count(*) FILTER (ingested_at > time::DATE + 1 + TIME '08:00:00') AS after_report,
       count(*) FILTER (ingested_at > time::DATE + 1 + TIME '16:20:00') AS after_load,
       max(epoch_us(ingested_at) - epoch_us(time)) / 1e6 AS max_delay_seconds
FROM (
    SELECT 'feed' AS source, time, ingested_at FROM feed_actions
    UNION ALL SELECT 'messenger', time, ingested_at FROM message_actions)
GROUP BY 1, 2
"""

USER_PROFILE_UPSERT = f"""
WITH seen AS (
    FROM feed_actions
    UNION ALL BY NAME SELECT user_id, time, 'sender' AS role FROM message_actions
    UNION ALL BY NAME SELECT receiver_id AS user_id, 'receiver' AS role FROM message_actions)
SELECT user_id, min(time) AS first_seen, max(time) AS last_seen, {ACTION_COUNTS_SQL},
       count(*) FILTER (role = 'sender') AS messages_sent,
       count(*) FILTER (role = 'receiver') AS messages_received,
       any_value(os ORDER BY time DESC, os DESC) AS os,
       any_value(gender ORDER BY time DESC, gender DESC) AS gender,
       any_value(age ORDER BY time DESC, age DESC) AS age
FROM seen WHERE user_id IS NOT NULL GROUP BY 1
"""

USER_ATTRIBUTE_HISTORY = """
WITH days AS (
    SELECT user_id, time::DATE AS day, os, gender, age FROM feed_actions WHERE user_id IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
    QUALIFY row_number() OVER (
        PARTITION BY user_id, day
        ORDER BY count(*) DESC, os NULLS FIRST, gender NULLS FIRST, age NULLS FIRST) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY day)
              - row_number() OVER (PARTITION BY user_id, os, gender, age ORDER BY day) AS run
    FROM days)
SELECT user_id, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY user_id ORDER BY min(day)) AS valid_to,
       os, gender, age, count(*) AS active_days
FROM runs GROUP BY user_id, os, gender, age, run
"""
