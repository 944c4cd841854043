"""DuckDB reference SQL for the report queries."""

from tallywatch.plans.shared_sql import (
    ACTION_COUNTS_SQL,
    MART_CTES,
    MESSAGE_SUMS_SQL,
    events,
)

_LAST_WEEK = events("time::DATE BETWEEN DATE '2024-01-23' AND DATE '2024-01-29'")

_FEED_DAYS = f"""
feed_days AS (
    SELECT time::DATE AS date, {ACTION_COUNTS_SQL}, likes / nullif(views, 0) AS ctr,
           count(DISTINCT user_id) AS dau
    FROM feed GROUP BY 1)"""

_MESSENGER_FIGURES = f"event_date, {MESSAGE_SUMS_SQL}, sum(users_sent) / nullif(sum(users_received), 0) AS srr"

FEED_KPIS = f"WITH {events()}, {_FEED_DAYS} SELECT * FROM feed_days"

DAILY_FEED_REPORT = f"""
WITH {_LAST_WEEK}, {_FEED_DAYS}
SELECT *, date = max(date) OVER () AS is_card, if(is_card, round_even(100 * ctr, 2), NULL) AS ctr_pct
FROM feed_days
"""

DAILY_MESSENGER_REPORT = f"""
WITH {_LAST_WEEK}, {_FEED_DAYS},
totals AS (
    SELECT {_MESSENGER_FIGURES} FROM summarized_metrics
    WHERE dimension = 'os' AND event_date >= DATE '2024-01-23' GROUP BY 1)
SELECT totals.*, dau, coalesce(event_date = max(date) OVER (), false) AS is_card,
       if(is_card, round_even(users_sent / nullif(dau, 0) * 100, 2), NULL) AS sent_pct,
       if(is_card, round_even(users_received / nullif(dau, 0) * 100, 2), NULL) AS received_pct,
       if(is_card, round_even(srr * 100, 2), NULL) AS srr_pct
FROM totals LEFT JOIN feed_days ON event_date = date
"""

MART_THEN_REPORT = f"""
WITH {_LAST_WEEK}, {_FEED_DAYS}, {MART_CTES},
totals AS (SELECT {_MESSENGER_FIGURES} FROM user_days GROUP BY 1),
points AS (
    SELECT 'feed' AS report, metric, date, value
    FROM feed_days, LATERAL (VALUES
        ('ctr', ctr), ('views', views), ('likes', likes), ('dau', dau)) AS kpis(metric, value)
    UNION ALL
    SELECT 'messenger', metric, event_date, value
    FROM totals, LATERAL (VALUES
        ('srr', srr), ('messages_sent', messages_sent), ('messages_received', messages_received),
        ('users_sent', users_sent), ('users_received', users_received)) AS kpis(metric, value))
SELECT *, min(value) OVER (PARTITION BY metric) AS series_min,
       max(value) OVER (PARTITION BY metric) AS series_max
FROM points
"""

MESSENGER_TOTALS_ALL_DIMENSIONS = f"""
SELECT {_MESSENGER_FIGURES} FROM summarized_metrics WHERE event_date >= DATE '2024-01-23' GROUP BY 1
"""

SCHEDULED_REPORT_OUTBOX = f"""
WITH seen AS (
    SELECT coalesce(nullif(chat, ''), 'default') AS destination, time::DATE AS date, run_id, started_at,
           count(DISTINCT user_id) AS dau, {ACTION_COUNTS_SQL}
    FROM job_runs JOIN feed_actions
        ON ingested_at <= started_at AND time::DATE BETWEEN started_at::DATE - 7 AND started_at::DATE - 1
    WHERE job_name = 'report' GROUP BY 1, 2, 3, 4),
cards AS (SELECT * FROM seen QUALIFY date = max(date) OVER (PARTITION BY run_id))
SELECT destination, date, run_id, dau, views, likes, likes / nullif(views, 0) AS ctr,
       concat_ws(chr(10), 'Feed report for ' || date, 'Active users: ' || dau, 'Views: ' || views,
                 'Likes: ' || likes,
                 'CTR: ' || coalesce(printf('%.2f%%', round_even(ctr * 100, 2)), 'n/a')) AS text
FROM cards QUALIFY row_number() OVER (PARTITION BY destination, date ORDER BY started_at, run_id) = 1
"""
