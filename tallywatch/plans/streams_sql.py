"""DuckDB reference SQL for the expected output of the streaming jobs once all input is processed."""

from tallywatch.plans.mart_sql import DIMENSION_MART
from tallywatch.plans.shared_sql import (
    ACTION_COUNTS_SQL,
    BUCKET_SQL,
    BUCKET_CTES,
    EXPORT_CTES,
    FINITE_VALUE_SQL,
    SESSION_CTES,
    events,
    build_verdict_ctes,
)

_TIMELY = events("ingested_at BETWEEN time AND time + INTERVAL 30 MINUTE")
_HORIZON = "TIMESTAMP '2024-01-30 16:15:00'"
_METRICS = "ts, users_feed, views, likes, likes / nullif(views, 0) AS ctr, messages"

STREAM_BUCKET_METRICS = f"WITH {events()}, {BUCKET_CTES} SELECT {_METRICS} FROM buckets"

STREAM_CLOSED_BUCKETS = f"WITH {_TIMELY}, {BUCKET_CTES} SELECT {_METRICS} FROM buckets WHERE ts < {_HORIZON}"

STREAM_ANOMALY_ALERTS = f"""
WITH {_TIMELY}, {BUCKET_CTES}, {build_verdict_ctes()}
SELECT metric, ts, {FINITE_VALUE_SQL} AS value, low, up FROM verdicts WHERE is_alert AND ts < {_HORIZON}
"""

STREAM_MART_UPSERT = DIMENSION_MART

STREAM_EXPORT_INGEST = f"""
WITH {EXPORT_CTES}
SELECT source_table, date_trunc('hour', ingested_at) AS arrival_hour, status, count(*) AS line_count
FROM parsed GROUP BY 1, 2, 3
"""

STREAM_DEDUPLICATED_KPIS = f"""
SELECT time::DATE AS date, count(*) AS event_count, {ACTION_COUNTS_SQL}, likes / nullif(views, 0) AS ctr,
       count(DISTINCT user_id) AS dau
FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM feed_actions) GROUP BY 1
"""

STREAM_FEED_SESSIONS = f"WITH {_TIMELY}, {SESSION_CTES} SELECT * FROM visits WHERE session_end < {_HORIZON}"

STREAM_UNANSWERED_MESSAGES = f"""
WITH {_TIMELY},
asked AS (
    SELECT {BUCKET_SQL} AS ts, EXISTS (
        FROM sent a
        WHERE a.user_id = m.receiver_id AND a.receiver_id = m.user_id
            AND a.time > m.time AND a.time <= m.time + INTERVAL 1 HOUR) AS is_answered
    FROM sent m WHERE user_id <> receiver_id)
SELECT ts, count(*) AS messages, count(*) FILTER (NOT is_answered) AS unanswered,
       unanswered / messages AS unanswered_share
FROM asked WHERE ts < {_HORIZON} GROUP BY 1
"""

STREAM_SENDER_BURSTS = f"""
WITH {_TIMELY}
SELECT user_id, {BUCKET_SQL} - INTERVAL (15 * step) MINUTE AS window_start,
       count(DISTINCT receiver_id) AS receivers, count(*) AS messages
FROM sent, range(4) AS steps(step)
WHERE user_id IS NOT NULL AND window_start + INTERVAL 1 HOUR <= {_HORIZON}
GROUP BY 1, 2 HAVING receivers >= 10
"""
