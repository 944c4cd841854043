"""DuckDB reference SQL for the mart queries."""

from tallywatch.plans.shared_sql import (
    MART_CTES,
    MEASURE_SUMS_SQL,
    MESSAGE_SUMS_SQL,
    SEGMENTS_SQL,
    events,
)

_YESTERDAY = "time::DATE = DATE '2024-01-29'"
_COMPLETE_DAYS = "BETWEEN DATE '2023-12-25' AND DATE '2024-01-29'"

DAILY_MART_LOAD = f"WITH {events(_YESTERDAY)}, {MART_CTES} SELECT * FROM mart"

DAILY_MART_LOAD_FEED_USERS = f"""
WITH {events(_YESTERDAY)}, {MART_CTES},
feed_users AS (
    SELECT event_date, os, gender, age, views, likes,
           coalesce(messages_received, 0) AS messages_received, coalesce(messages_sent, 0) AS messages_sent,
           coalesce(users_received, 0) AS users_received, coalesce(users_sent, 0) AS users_sent
    FROM reading
    LEFT JOIN (SELECT * FROM incoming LEFT JOIN outgoing USING (user_id, event_date))
        USING (user_id, event_date))
SELECT event_date, dimension, dimension_value, {MEASURE_SUMS_SQL} FROM feed_users, {SEGMENTS_SQL} GROUP BY 1, 2, 3
"""

DIMENSION_MART = f"WITH {events()}, {MART_CTES} SELECT * FROM mart"

MART_BACKFILL = f"""
WITH {events(f"time::DATE {_COMPLETE_DAYS}")}, {MART_CTES}
SELECT * FROM mart UNION ALL SELECT * FROM summarized_metrics WHERE event_date NOT {_COMPLETE_DAYS}
"""

MART_LATE_REFRESH = f"""
WITH {events("ingested_at <= TIMESTAMP '2024-01-30 16:20:00'")}, {MART_CTES},
touched AS (
    SELECT time::DATE
    FROM (SELECT time, ingested_at FROM feed UNION ALL SELECT time, ingested_at FROM sent)
    WHERE ingested_at > TIMESTAMP '2024-01-29 16:20:00' AND time < TIMESTAMP '2024-01-30')
SELECT * FROM mart WHERE event_date IN (FROM touched)
UNION ALL SELECT * FROM summarized_metrics WHERE event_date NOT IN (FROM touched)
"""

STORED_MART_AUDIT = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS day
    FROM summarized_metrics),
different AS (SELECT DISTINCT * FROM summarized_metrics),
conflicts AS (
    SELECT event_date FROM different GROUP BY event_date, dimension, dimension_value HAVING count(*) > 1),
totals AS (
    SELECT event_date, {MEASURE_SUMS_SQL} FROM different
    WHERE dimension IN ('os', 'gender', 'age') GROUP BY event_date, dimension),
figures AS (
    SELECT day,
           (SELECT count(*) FROM summarized_metrics WHERE event_date = day) AS stored_rows,
           (SELECT count(*) FROM different WHERE event_date = day) AS distinct_rows,
           (SELECT count(*) FROM conflicts WHERE event_date = day) AS conflicting_keys,
           (SELECT count(*) = 3 AND count(DISTINCT totals) = 1 FROM totals WHERE event_date = day) AS balanced
    FROM calendar)
SELECT day AS event_date, stored_rows, stored_rows - distinct_rows AS repeated_rows, conflicting_keys,
       CASE WHEN stored_rows = 0 THEN 'missing' WHEN conflicting_keys > 0 THEN 'conflicting'
            WHEN NOT balanced THEN 'unbalanced' WHEN repeated_rows > 0 THEN 'repeated' ELSE 'ok' END AS status
FROM figures
"""

MART_RECONCILIATION = f"""
WITH {events(f"time::DATE {_COMPLETE_DAYS}")}, {MART_CTES},
kept AS (
    SELECT event_date, dimension, dimension_value, {MEASURE_SUMS_SQL}
    FROM summarized_metrics WHERE event_date {_COMPLETE_DAYS} GROUP BY 1, 2, 3)
SELECT event_date, dimension, dimension_value,
       CASE WHEN k.views IS NULL THEN 'missing' WHEN m.views IS NULL THEN 'extra'
            WHEN k = m THEN 'equal' ELSE 'differs' END AS status,
       coalesce(k.views, 0) - coalesce(m.views, 0) AS views_diff,
       coalesce(k.likes, 0) - coalesce(m.likes, 0) AS likes_diff,
       coalesce(k.messages_received, 0) - coalesce(m.messages_received, 0) AS messages_received_diff,
       coalesce(k.messages_sent, 0) - coalesce(m.messages_sent, 0) AS messages_sent_diff,
       coalesce(k.users_received, 0) - coalesce(m.users_received, 0) AS users_received_diff,
       coalesce(k.users_sent, 0) - coalesce(m.users_sent, 0) AS users_sent_diff
FROM kept k FULL JOIN mart m USING (event_date, dimension, dimension_value)
"""

MART_SINGLE_ATTRIBUTION = f"""
WITH {events()}, {MART_CTES},
last_rows AS (
    SELECT user_id, time::DATE AS event_date, os, gender, age FROM feed
    QUALIFY row_number() OVER (
        PARTITION BY user_id, time::DATE
        ORDER BY time DESC, os DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST) = 1),
attributed AS (
    SELECT m.*, os, gender, age
    FROM messaging m ASOF LEFT JOIN last_rows l ON m.user_id = l.user_id AND m.event_date >= l.event_date
    WHERE m.user_id IS NOT NULL)
SELECT event_date, dimension, dimension_value, {MESSAGE_SUMS_SQL} FROM attributed, {SEGMENTS_SQL} GROUP BY 1, 2, 3
"""

FEED_ACTIVITY = f"WITH {events()}, {MART_CTES} SELECT * FROM reading"

MESSAGE_ACTIVITY = (
    f"WITH {events()}, {MART_CTES} SELECT * FROM messaging WHERE user_id IS NOT NULL"
)

USER_DAY_ACTIVITY = (
    f"WITH {events()}, {MART_CTES} SELECT * FROM user_days WHERE user_id IS NOT NULL"
)

USER_DAY_MELTED = f"WITH {events()}, {MART_CTES} SELECT * FROM melted"

WAREHOUSE_MART_ROUND_TRIP = f"""
SELECT event_date, dimension, count(*) AS stored_rows, {MEASURE_SUMS_SQL} FROM summarized_metrics GROUP BY 1, 2
"""
