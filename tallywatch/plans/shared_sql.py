"""Shared DuckDB SQL fragments: expressions and lists of common table expressions (CTEs)."""

# Unpivots each row of the preceding relation into one row per dimension.
SEGMENTS_SQL = """LATERAL (VALUES
    ('os', coalesce(os, 'unknown')),
    ('gender', coalesce(gender::VARCHAR, 'unknown')),
    ('age', coalesce(age::VARCHAR, 'unknown'))) AS segments(dimension, dimension_value)"""

ACTION_COUNTS_SQL = "count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes"

FEED_BUCKET_COUNTS_SQL = """count(DISTINCT user_id) AS users_feed,
    count(user_id) FILTER (action = 'view') AS views, count(user_id) FILTER (action = 'like') AS likes"""

MESSAGE_SUMS_SQL = """sum(messages_received)::BIGINT AS messages_received,
    sum(messages_sent)::BIGINT AS messages_sent,
    sum(users_received)::BIGINT AS users_received, sum(users_sent)::BIGINT AS users_sent"""

MEASURE_SUMS_SQL = (
    f"sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes, {MESSAGE_SUMS_SQL}"
)

BUCKET_SQL = "time_bucket(INTERVAL 15 MINUTE, time)"
UNBOUNDED_CTR_SQL = (
    "CASE WHEN views > 0 THEN likes / views WHEN likes > 0 THEN 'inf'::DOUBLE END"
)
FINITE_VALUE_SQL = "CASE WHEN isfinite(value) THEN value END"


def events(condition: str = "true") -> str:
    """Build the ``feed`` and ``sent`` CTEs: feed actions and messages filtered by ``condition``."""
    return f"""
    feed AS (SELECT * FROM feed_actions WHERE {condition}),
    sent AS (SELECT * FROM message_actions WHERE {condition})"""


# Requires feed and sent. Defines messaging, user_days, melted and mart.
MART_CTES = f"""
    outgoing AS (
        SELECT user_id, time::DATE AS event_date,
               count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
        FROM sent GROUP BY 1, 2),
    incoming AS (
        SELECT receiver_id AS user_id, time::DATE AS event_date,
               count(*) AS messages_received, count(DISTINCT sent.user_id) AS users_received
        FROM sent GROUP BY 1, 2),
    messaging AS (
        SELECT user_id, event_date,
               coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
               coalesce(messages_received, 0) AS messages_received,
               coalesce(users_received, 0) AS users_received
        FROM outgoing FULL JOIN incoming USING (user_id, event_date)),
    reading AS (
        SELECT user_id, time::DATE AS event_date, os, gender, age, {ACTION_COUNTS_SQL} FROM feed GROUP BY ALL),
    user_days AS (
        SELECT user_id, event_date, os, gender, age, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
               coalesce(messages_received, 0) AS messages_received,
               coalesce(messages_sent, 0) AS messages_sent,
               coalesce(users_received, 0) AS users_received, coalesce(users_sent, 0) AS users_sent
        FROM reading FULL JOIN messaging USING (user_id, event_date)),
    melted AS (
        SELECT event_date, dimension, dimension_value,
               views, likes, messages_received, messages_sent, users_received, users_sent
        FROM user_days, {SEGMENTS_SQL}),
    mart AS (SELECT event_date, dimension, dimension_value, {MEASURE_SUMS_SQL} FROM melted GROUP BY 1, 2, 3)"""

# Requires feed and sent. Defines buckets and series (one row per bucket and metric).
BUCKET_CTES = f"""
    buckets AS (
        SELECT *
        FROM (SELECT {BUCKET_SQL} AS ts, {FEED_BUCKET_COUNTS_SQL} FROM feed GROUP BY 1)
        JOIN (SELECT {BUCKET_SQL} AS ts, count(*) AS messages FROM sent GROUP BY 1) USING (ts)),
    series AS (
        SELECT metric, ts, value
        FROM buckets, LATERAL (VALUES
            ('users_feed', users_feed::DOUBLE), ('views', views), ('likes', likes),
            ('ctr', {UNBOUNDED_CTR_SQL}), ('messages', messages)) AS metrics(metric, value))"""


def build_verdict_ctes(
    keys: str = "metric",
    iqr_factor: str = "4",
    window_rows: str = "5",
    rows_ahead: int = 0,
) -> str:
    """Build CTEs ending in ``verdicts``, which adds quartiles, bounds, deviation and ``is_alert`` to ``series``."""
    return f"""
    history AS (
        SELECT *, count({FINITE_VALUE_SQL}) OVER recent = {window_rows} AS is_full,
               quantile_cont({FINITE_VALUE_SQL}, [0.25, 0.75]) OVER recent AS quartiles,
               abs(1 - value / nullif(lag(value) OVER (PARTITION BY {keys} ORDER BY ts), 0)) AS change
        FROM series
        WINDOW recent AS (PARTITION BY {keys} ORDER BY ts ROWS BETWEEN {window_rows} PRECEDING AND 1 PRECEDING)),
    fences AS (
        SELECT *, if(is_full, quartiles[1], NULL) AS q25, if(is_full, quartiles[2], NULL) AS q75,
               q75 - q25 AS iqr, if(isfinite(change), change, NULL) AS deviation
        FROM history),
    smoothed AS (
        SELECT *, avg(q25 - {iqr_factor} * iqr) OVER nearby AS low, avg(q75 + {iqr_factor} * iqr) OVER nearby AS up
        FROM fences
        WINDOW nearby AS (
            PARTITION BY {keys} ORDER BY ts ROWS BETWEEN {window_rows} // 2 PRECEDING AND {rows_ahead} FOLLOWING)),
    verdicts AS (
        SELECT *, coalesce(value < low - 1e-9 OR value > up + 1e-9, false) AS is_alert FROM smoothed)"""


# Requires export_lines. Defines parsed, with each line's validation status and its fields as strings.
EXPORT_CTES = r"""
    split AS (
        SELECT *, source_table = 'feed_actions' AS is_feed,
               [nullif(part, '\N') FOR part IN string_split(payload, chr(9))] AS parts
        FROM export_lines),
    fields AS (
        SELECT *, parts[1] AS user_id, if(is_feed, NULL, parts[2]) AS receiver_id,
               if(is_feed, parts[2], parts[3]) AS moment, parts[3] AS action, parts[4] AS os,
               parts[5] AS gender, parts[6] AS age, parts[7] AS post_id
        FROM split),
    parsed AS (
        SELECT *, CASE
            WHEN source_table NOT IN ('feed_actions', 'message_actions') THEN 'unknown_table'
            WHEN payload IS NULL OR len(parts) <> if(is_feed, 7, 3) THEN 'bad_shape'
            WHEN moment IS NULL OR moment LIKE '0000%' OR length(moment) <> 19
                OR moment IS DISTINCT FROM try_cast(moment AS TIMESTAMP)::VARCHAR THEN 'bad_time'
            WHEN len([x FOR x IN [user_id, receiver_id, post_id, gender, age]
                      IF NOT regexp_full_match(x, '-?[0-9]+')
                         OR x IS NOT NULL AND try_cast(x AS BIGINT) IS NULL])
               + len([x FOR x IN [gender, age] IF x IS NOT NULL AND try_cast(x AS INTEGER) IS NULL]) > 0
                THEN 'bad_number'
            ELSE 'ok' END AS status
        FROM fields)"""

# Requires feed. Defines visits, with one row per session.
SESSION_CTES = f"""
    moments AS (
        SELECT user_id, time, count(*) AS actions, {ACTION_COUNTS_SQL},
               time > lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTE AS is_start
        FROM feed WHERE user_id IS NOT NULL GROUP BY user_id, time),
    visits AS (
        SELECT user_id, min(time) AS session_start, max(time) AS session_end,
               sum(actions)::BIGINT AS actions, sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes
        FROM (
            SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY user_id ORDER BY time) AS visit
            FROM moments)
        GROUP BY user_id, visit)"""
