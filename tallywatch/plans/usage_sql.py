"""DuckDB reference SQL for the expected results of the exact audience and engagement queries."""

from tallywatch.plans.shared_sql import (
    ACTION_COUNTS_SQL,
    SEGMENTS_SQL,
    SESSION_CTES,
    events,
)

SEGMENT_WEEK_OVER_WEEK = f"""
WITH weeks AS (
    SELECT date_trunc('week', time)::DATE AS week_start, dimension, dimension_value,
           count(DISTINCT user_id) AS active_users, {ACTION_COUNTS_SQL}, likes / nullif(views, 0) AS ctr
    FROM feed_actions, {SEGMENTS_SQL} GROUP BY 1, 2, 3)
SELECT w.*, w.active_users / nullif(p.active_users, 0) AS users_ratio,
       w.views / nullif(p.views, 0) AS views_ratio, w.ctr / nullif(p.ctr, 0) AS ctr_ratio
FROM weeks w LEFT JOIN weeks p
    ON p.week_start = w.week_start - 7 AND p.dimension = w.dimension AND p.dimension_value = w.dimension_value
"""

FEED_KPI_CUBE = f"""
SELECT time::DATE AS date,
       grouping(os) = 0 AS by_os, grouping(gender) = 0 AS by_gender, grouping(age) = 0 AS by_age,
       os, gender, age, count(DISTINCT user_id) AS dau, {ACTION_COUNTS_SQL}, likes / nullif(views, 0) AS ctr
FROM feed_actions GROUP BY time::DATE, CUBE (os, gender, age)
"""

CTR_CHANGE_BREAKDOWN = f"""
WITH counts AS (
    SELECT time::DATE AS date, dimension, dimension_value, {ACTION_COUNTS_SQL}
    FROM feed_actions, {SEGMENTS_SQL} WHERE action IN ('view', 'like') GROUP BY 1, 2, 3),
days AS (SELECT time::DATE AS date, {ACTION_COUNTS_SQL} FROM feed_actions GROUP BY 1 HAVING views > 0),
paired AS (
    SELECT date, dimension, dimension_value, coalesce(a.views, 0) AS v1, coalesce(a.likes, 0) AS l1,
           coalesce(b.views, 0) AS v0, coalesce(b.likes, 0) AS l0
    FROM counts a FULL JOIN (SELECT * REPLACE (date + 1 AS date) FROM counts) b
        USING (date, dimension, dimension_value))
SELECT paired.date, dimension, dimension_value,
       if(v0 > 0 AND v1 > 0, (l1 - v1 * l0 / v0) / d1.views, 0) AS rate_effect,
       (l1 - v1 * d0.likes / d0.views) / d1.views - (l0 - v0 * d0.likes / d0.views) / d0.views - rate_effect
           AS mix_effect,
       d1.likes / d1.views - d0.likes / d0.views AS ctr_change
FROM paired JOIN days d1 ON d1.date = paired.date JOIN days d0 ON d0.date = paired.date - 1
"""

ROLLING_ACTIVE_USERS = """
WITH active AS (SELECT DISTINCT user_id, time::DATE AS day FROM feed_actions)
SELECT date, count(DISTINCT user_id) FILTER (day = date) AS dau,
       count(DISTINCT user_id) FILTER (day > date - 7) AS wau, count(DISTINCT user_id) AS mau,
       dau / nullif(mau, 0) AS stickiness
FROM (SELECT DISTINCT day AS date FROM active) JOIN active ON day BETWEEN date - 27 AND date GROUP BY 1
"""

DAILY_AUDIENCE_SPLIT = """
WITH roles AS (
    SELECT time::DATE AS date, user_id, 'feed' AS role FROM feed_actions
    UNION SELECT time::DATE, user_id, 'sender' FROM message_actions
    UNION SELECT time::DATE, receiver_id, 'receiver' FROM message_actions),
people AS (
    SELECT date, user_id,
           bool_or(role = 'feed') AS f, bool_or(role = 'sender') AS s, bool_or(role = 'receiver') AS r
    FROM roles GROUP BY 1, 2)
SELECT date, count(user_id) FILTER (f) AS dau,
       count(user_id) FILTER (s) AS senders, count(user_id) FILTER (r) AS receivers,
       count(user_id) FILTER (NOT (s OR r)) AS feed_only, count(user_id) FILTER (NOT f) AS messenger_only,
       dau - feed_only AS both_services,
       count(user_id) FILTER (f AND s) / nullif(dau, 0) AS sent_share,
       count(user_id) FILTER (f AND r) / nullif(dau, 0) AS received_share,
       senders / nullif(receivers, 0) AS people_srr
FROM people GROUP BY 1
"""

_USERS_WITH_CLOCKS = "feed_actions WHERE user_id IS NOT NULL AND year(time) >= 2000"

RETENTION_COHORTS = f"""
WITH active AS (SELECT DISTINCT user_id, time::DATE AS day FROM {_USERS_WITH_CLOCKS}),
members AS (
    SELECT user_id, min(day) AS cohort_date, count(*) OVER (PARTITION BY min(day)) AS cohort_size
    FROM active GROUP BY 1)
SELECT cohort_date, (day - cohort_date)::INTEGER AS day_offset, cohort_size, count(*) AS retained,
       retained / cohort_size AS retention
FROM active JOIN members USING (user_id) GROUP BY 1, 2, 3
"""

WEEKLY_GROWTH_ACCOUNTING = f"""
WITH active AS (SELECT DISTINCT user_id, date_trunc('week', time)::DATE AS week FROM {_USERS_WITH_CLOCKS}),
first_weeks AS (SELECT user_id, min(week) AS first_week FROM active GROUP BY 1),
moves AS (
    SELECT *
    FROM (SELECT user_id, week AS week_start, true AS is_active FROM active)
    FULL JOIN (SELECT user_id, week + 7 AS week_start, true AS was_active FROM active)
        USING (user_id, week_start))
SELECT week_start, count(*) FILTER (week_start = first_week) AS new_users,
       count(*) FILTER (is_active AND was_active) AS retained_users,
       count(*) FILTER (was_active IS NULL AND week_start > first_week) AS returned_users,
       count(*) FILTER (is_active IS NULL) AS lost_users
FROM moves JOIN first_weeks USING (user_id) GROUP BY 1 HAVING bool_or(is_active)
"""

ACTIVATION_FUNNEL = f"""
WITH RECURSIVE {events("time >= TIMESTAMP '2000-01-01'")},
steps(step, action) AS (VALUES (1, 'view'), (2, 'like'), (3, 'send'), (4, 'receive')),
taken AS (
    SELECT user_id, time AS ts, step FROM feed JOIN steps USING (action) WHERE step <= 2
    UNION SELECT user_id, time, 3 FROM sent WHERE user_id <> receiver_id
    UNION SELECT receiver_id, time, 4 FROM sent WHERE user_id <> receiver_id),
reached AS (
    SELECT user_id, step, min(ts) AS start, min(ts) AS ts
    FROM taken WHERE step = 1 AND user_id IS NOT NULL GROUP BY 1, 2
    UNION ALL
    SELECT r.user_id, t.step, r.start, min(t.ts)
    FROM reached r JOIN taken t
        ON t.user_id = r.user_id AND t.step = r.step + 1 AND t.ts >= r.ts AND t.ts < r.start + INTERVAL 7 DAY
    GROUP BY 1, 2, 3),
counted AS (
    SELECT cohort_date, step, action, count(user_id) AS users, avg(epoch(ts - start) / 3600) AS mean_hours
    FROM (SELECT DISTINCT start::DATE AS cohort_date, steps.* FROM reached, steps)
    LEFT JOIN (SELECT *, start::DATE AS cohort_date FROM reached) USING (cohort_date, step)
    GROUP BY 1, 2, 3)
SELECT cohort_date, step, action, users,
       users / nullif(lag(users) OVER (PARTITION BY cohort_date ORDER BY step), 0) AS conversion, mean_hours
FROM counted
"""

DAILY_SESSION_KPIS = f"""
WITH {events()}, {SESSION_CTES}
SELECT session_start::DATE AS date, count(*) AS sessions, count(DISTINCT user_id) AS users,
       sum(actions)::BIGINT AS actions, count(*) FILTER (likes > 0) AS liked_sessions,
       avg(epoch(session_end - session_start)) AS mean_seconds,
       median(epoch(session_end - session_start)) AS median_seconds
FROM visits GROUP BY 1
"""

LIKE_ATTRIBUTION = """
WITH delays AS (
    SELECT l.time::DATE AS date, if(epoch(l.time - v.time) <= 3600, epoch(l.time - v.time), NULL) AS delay
    FROM (FROM feed_actions WHERE action = 'like') l
    ASOF LEFT JOIN (FROM feed_actions WHERE action = 'view') v
        ON l.user_id = v.user_id AND l.post_id = v.post_id AND l.time >= v.time)
SELECT date, count(*) AS likes, count(delay) AS attributed_likes, count(*) - count(delay) AS orphan_likes,
       avg(delay) AS mean_delay_seconds, median(delay) AS median_delay_seconds
FROM delays GROUP BY 1
"""

MESSAGE_REPLY_TIMES = """
WITH turns AS (
    SELECT DISTINCT user_id, list_sort([user_id, receiver_id]) AS pair, time
    FROM message_actions WHERE user_id <> receiver_id),
waits AS (
    SELECT *, if(lag(user_id) OVER w <> user_id, epoch(time - lag(time) OVER w), NULL) AS wait
    FROM turns WINDOW w AS (PARTITION BY pair ORDER BY time, user_id))
SELECT time::DATE AS date, count(*) AS messages, count(DISTINCT pair) AS conversations,
       count(wait) AS replies,
       quantile_cont(wait, 0.5) AS median_wait_seconds, quantile_cont(wait, 0.9) AS p90_wait_seconds
FROM waits GROUP BY 1
"""

TOP_POSTS_DAILY = f"""
WITH posts AS (
    SELECT time::DATE AS date, post_id, {ACTION_COUNTS_SQL},
           count(DISTINCT user_id) FILTER (action = 'view') AS viewers
    FROM feed_actions WHERE post_id IS NOT NULL GROUP BY 1, 2)
SELECT date,
       (row_number() OVER (PARTITION BY date ORDER BY views DESC, likes DESC, post_id))::INTEGER AS place,
       post_id, views, likes, viewers, likes / views AS ctr
FROM posts WHERE views > 0 QUALIFY place <= 10
"""

HEAVY_USER_OUTLIERS = """
WITH user_days AS (
    SELECT time::DATE AS date, user_id, count(*) AS actions
    FROM feed_actions WHERE user_id IS NOT NULL GROUP BY 1, 2),
days AS (
    SELECT date, quantile_cont(actions, 0.25) AS q25, quantile_cont(actions, 0.75) AS q75,
           sum(actions) AS all_actions
    FROM user_days GROUP BY 1)
SELECT date, user_id, actions, q75 + 4 * (q75 - q25) AS fence, actions / all_actions AS share
FROM user_days JOIN days USING (date) WHERE actions > fence
"""

CTR_SEGMENT_TEST = f"""
WITH rates AS (
    SELECT dimension, dimension_value, user_id, {ACTION_COUNTS_SQL}, likes / views AS rate
    FROM feed_actions, {SEGMENTS_SQL} WHERE user_id IS NOT NULL GROUP BY 1, 2, 3 HAVING views > 0),
sides AS (
    SELECT dimension, s.dimension_value,
           if(r.dimension_value = s.dimension_value, rate, NULL) AS own,
           if(r.dimension_value <> s.dimension_value, rate, NULL) AS other
    FROM (SELECT DISTINCT dimension, dimension_value FROM rates) s JOIN rates r USING (dimension)),
compared AS (
    SELECT dimension, dimension_value, count(own) AS units, avg(own) AS mean_ctr,
           count(other) AS other_units, avg(other) AS other_mean_ctr,
           sqrt(var_samp(own) / count(own) + var_samp(other) / count(other)) AS s
    FROM sides GROUP BY 1, 2)
SELECT * EXCLUDE (s), if(s >= 1e-6, (mean_ctr - other_mean_ctr) / s, NULL) AS t_statistic FROM compared
"""
