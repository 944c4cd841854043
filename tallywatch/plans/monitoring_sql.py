"""DuckDB reference SQL for the monitoring queries."""

from tallywatch.plans.shared_sql import (
    BUCKET_SQL,
    BUCKET_CTES,
    FEED_BUCKET_COUNTS_SQL,
    FINITE_VALUE_SQL,
    SEGMENTS_SQL,
    UNBOUNDED_CTR_SQL,
    events,
    build_verdict_ctes,
)

_SINCE_YESTERDAY = events(
    "time >= TIMESTAMP '2024-01-29' AND time < TIMESTAMP '2024-01-30 16:15:00'"
)
_CHART = f"metric, ts, {FINITE_VALUE_SQL} AS value, low, up"

_FEED_METRICS = f"""
    ('users_feed', users_feed::DOUBLE), ('views', views), ('likes', likes), ('ctr', {UNBOUNDED_CTR_SQL})"""

_ALL_METRICS = f"LATERAL (VALUES {_FEED_METRICS}, ('messages', messages)) AS metrics(metric, value)"

_GRID = """
grid AS (
    SELECT * FROM generate_series(
        TIMESTAMP '2023-12-25', TIMESTAMP '2024-01-30 16:00:00', INTERVAL 15 MINUTE) AS steps(ts))"""

_SEGMENT_SERIES = f"""
segment_series AS (
    SELECT dimension, dimension_value, metric, ts, value
    FROM (
        SELECT dimension, dimension_value, {BUCKET_SQL} AS ts, {FEED_BUCKET_COUNTS_SQL}
        FROM feed_actions, {SEGMENTS_SQL} GROUP BY 1, 2, 3),
    LATERAL (VALUES {_FEED_METRICS}) AS metrics(metric, value))"""

ANOMALY_ALERT_RUN = f"""
WITH {_SINCE_YESTERDAY}, {BUCKET_CTES}, {build_verdict_ctes()}
SELECT {_CHART}, is_alert::INTEGER AS is_alert, deviation
FROM verdicts WHERE ts = (SELECT max(ts) FROM buckets)
"""

_LATEST_VERDICT_PER_RUN = f"""
run_days AS (
    SELECT run_id, started_at, coalesce(nullif(chat, ''), 'default') AS destination,
           time_bucket(INTERVAL 15 MINUTE, started_at) AS open_bucket,
           unnest([started_at::DATE - 1, started_at::DATE]) AS day
    FROM job_runs WHERE job_name = 'alerts'),
feed_seen AS (
    SELECT run_id, started_at, destination, {BUCKET_SQL} AS ts, {FEED_BUCKET_COUNTS_SQL}
    FROM run_days JOIN feed_actions ON time::DATE = day AND time < open_bucket AND ingested_at <= started_at
    GROUP BY 1, 2, 3, 4),
messages_seen AS (
    SELECT run_id, {BUCKET_SQL} AS ts, count(*) AS messages
    FROM run_days JOIN message_actions
        ON time::DATE = day AND time < open_bucket AND ingested_at <= started_at
    GROUP BY 1, 2),
series AS (
    SELECT run_id, started_at, destination, metric, ts, value
    FROM (FROM feed_seen JOIN messages_seen USING (run_id, ts)), {_ALL_METRICS}),
{build_verdict_ctes("run_id, metric")},
latest AS (SELECT * FROM verdicts QUALIFY ts = max(ts) OVER (PARTITION BY run_id))"""

SCHEDULED_ALERT_OUTBOX = f"""
WITH {_LATEST_VERDICT_PER_RUN}
SELECT destination, metric, ts, run_id, {FINITE_VALUE_SQL} AS value FROM latest WHERE is_alert
QUALIFY row_number() OVER (PARTITION BY destination, metric, ts ORDER BY started_at, run_id) = 1
"""

ALERT_REVISION_AUDIT = f"""
WITH live AS (
    WITH {_LATEST_VERDICT_PER_RUN}
    SELECT metric, ts, run_id, {FINITE_VALUE_SQL} AS live_value, is_alert AS was_alert FROM latest
    QUALIFY row_number() OVER (PARTITION BY metric, ts ORDER BY started_at, run_id) = 1),
settled AS (
    WITH {events()}, {BUCKET_CTES}, {build_verdict_ctes()}
    SELECT metric, ts, {FINITE_VALUE_SQL} AS final_value, is_alert FROM verdicts)
SELECT metric, ts, run_id, live_value, final_value,
       CASE WHEN run_id IS NULL THEN 'unjudged' WHEN NOT was_alert THEN 'missed'
            WHEN is_alert THEN 'confirmed' ELSE 'false_alarm' END AS outcome
FROM settled LEFT JOIN live USING (metric, ts) WHERE was_alert OR is_alert
"""

BUCKET_METRICS = f"""
WITH {events("time < TIMESTAMP '2024-01-30 16:15:00'")}, {BUCKET_CTES}
SELECT ts, ts::DATE AS date, strftime(ts, '%H:%M') AS hm, users_feed, views, likes,
       likes / nullif(views, 0) AS ctr, messages,
       row_number() OVER (ORDER BY ts) AS oldest_first, row_number() OVER (ORDER BY ts DESC) AS newest_first
FROM buckets
"""

IQR_BANDS = f"""
WITH {events()}, {BUCKET_CTES}, {build_verdict_ctes(rows_ahead=2)}
SELECT metric, ts, {FINITE_VALUE_SQL} AS value, q25, q75, iqr, low, up FROM verdicts
"""

ALERT_HISTORY_REPLAY = f"""
WITH {events()}, {BUCKET_CTES}, {build_verdict_ctes()} SELECT {_CHART}, deviation FROM verdicts WHERE is_alert
"""

ALERT_CHART_CONTEXT = f"""
WITH {_SINCE_YESTERDAY}, {BUCKET_CTES}, {build_verdict_ctes(rows_ahead=2)}
SELECT {_CHART} FROM verdicts
WHERE metric IN (SELECT metric FROM verdicts WHERE is_alert AND ts = (SELECT max(ts) FROM buckets))
"""

ALERT_EPISODES = f"""
WITH {events()}, {BUCKET_CTES}, {build_verdict_ctes()},
recoveries AS (
    SELECT *, min(ts) FILTER (NOT is_alert) OVER (PARTITION BY metric ORDER BY ts DESC) AS recovered_ts
    FROM verdicts)
SELECT metric, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS buckets,
       arg_min(if(value < low, 'drop', 'spike'), ts) AS direction, recovered_ts
FROM recoveries WHERE is_alert GROUP BY metric, recovered_ts
"""

ALERT_ROOT_CAUSE = f"""
WITH {events()}, {BUCKET_CTES}, {build_verdict_ctes()}, {_SEGMENT_SERIES},
alerts AS (
    SELECT metric, ts, lag(ts) OVER w AS previous_ts, (value - lag(value) OVER w)::BIGINT AS total_delta
    FROM verdicts WHERE metric IN ('views', 'likes')
    WINDOW w AS (PARTITION BY metric ORDER BY ts) QUALIFY is_alert),
moves AS (
    SELECT a.metric, a.ts, dimension, dimension_value, total_delta,
           sum(if(s.ts = a.ts, value, -value))::BIGINT AS delta
    FROM alerts a JOIN segment_series s ON s.metric = a.metric AND s.ts IN (a.ts, a.previous_ts)
    GROUP BY ALL HAVING delta <> 0)
SELECT metric, ts, dimension,
       (row_number() OVER (
           PARTITION BY metric, ts, dimension ORDER BY abs(delta) DESC, dimension_value))::INTEGER AS place,
       dimension_value, delta, total_delta
FROM moves QUALIFY place <= 3
"""

INCIDENT_DETECTION_TIMES = f"""
WITH {events()}, {BUCKET_CTES}, {build_verdict_ctes()}
SELECT incident_id, kind, count(ts) AS alerts, first(metric ORDER BY ts, metric) AS first_metric,
       epoch(min(ts) + INTERVAL 15 MINUTE - started_at) / 60 AS minutes_to_alert
FROM incidents LEFT JOIN (FROM verdicts WHERE is_alert)
    ON started_at < ts + INTERVAL 15 MINUTE AND coalesce(ended_at, started_at + INTERVAL 1 HOUR) > ts
GROUP BY incident_id, kind, started_at
"""

_FILLED_SERIES = f"""{_GRID},
filled AS (
    SELECT *
    FROM (SELECT ts, {FEED_BUCKET_COUNTS_SQL} FROM grid LEFT JOIN feed_actions ON {BUCKET_SQL} = ts GROUP BY 1)
    JOIN (SELECT ts, count(time) AS messages FROM grid LEFT JOIN message_actions ON {BUCKET_SQL} = ts GROUP BY 1)
        USING (ts)),
series AS (SELECT metric, ts, value FROM filled, {_ALL_METRICS})"""

INCIDENT_IMPACT = f"""
WITH {_FILLED_SERIES},
hit AS (
    SELECT incident_id, metric, ts, value
    FROM incidents JOIN series
        ON started_at < ts + INTERVAL 15 MINUTE AND coalesce(ended_at, started_at + INTERVAL 1 HOUR) > ts
    WHERE metric IN ('views', 'likes', 'messages')),
compared AS (
    SELECT incident_id, hit.metric, hit.ts, hit.value, median(calm.value) AS usual
    FROM hit JOIN (FROM series WHERE ts NOT IN (SELECT ts FROM hit)) calm
        ON calm.metric = hit.metric AND calm.ts::TIME = hit.ts::TIME
            AND abs(calm.ts::DATE - hit.ts::DATE) <= 7
    GROUP BY ALL)
SELECT incident_id, metric, count(*) AS buckets, sum(value)::BIGINT AS actual, sum(usual) AS expected,
       actual / nullif(expected, 0) - 1 AS change
FROM compared GROUP BY 1, 2
"""

SLOW_DRIFT_ALERTS = f"""
WITH {_FILLED_SERIES},
compared AS (
    SELECT *, median(value) OVER (
        PARTITION BY metric, ts::TIME ORDER BY ts ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual
    FROM series WHERE metric <> 'ctr'),
limits AS (
    SELECT *, 0.05::DOUBLE * sum(usual) OVER last_day AS most FROM compared
    WINDOW last_day AS (PARTITION BY metric ORDER BY ts ROWS 95 PRECEDING)
    QUALIFY count(usual) OVER last_day = 96),
sums AS (
    SELECT *, sum(sign * (value - usual) - usual / 4) OVER w AS running
    FROM limits, (VALUES ('rise', 1), ('fall', -1)) AS sides(direction, sign)
    WINDOW w AS (PARTITION BY metric, direction ORDER BY ts)),
excesses AS (
    SELECT *, running - least(0, min(running) OVER (PARTITION BY metric, direction ORDER BY ts)) AS above
    FROM sums),
stretches AS (
    SELECT *, max(ts) FILTER (above = 0) OVER (PARTITION BY metric, direction ORDER BY ts) AS calm_ts
    FROM excesses QUALIFY above > 0)
SELECT metric, direction, min(ts) AS first_ts, min(ts) FILTER (above > most) AS detected_ts,
       first(ts ORDER BY above DESC, ts) AS last_ts, max(above) AS excess
FROM stretches GROUP BY metric, direction, calm_ts
HAVING detected_ts IS NOT NULL AND last_ts > first_ts + INTERVAL 2 HOUR
"""

GAP_FILLED_ALERTS = f"""
WITH {_FILLED_SERIES}, {build_verdict_ctes()}
SELECT {_CHART}, is_alert::INTEGER AS is_alert FROM verdicts
"""

SEGMENT_ALERTS = f"""
WITH {_SEGMENT_SERIES}, series AS (FROM segment_series), {build_verdict_ctes("dimension, dimension_value, metric")}
SELECT dimension, dimension_value, {_CHART} FROM verdicts WHERE is_alert
"""

RULE_BASED_ALERTS = f"""
WITH {_SEGMENT_SERIES},
series AS (
    SELECT rule_id, ts, value, coalesce(iqr_factor, 4) AS a, coalesce(window_rows, 5) AS n,
           coalesce(nullif(chat, ''), 'default') AS destination
    FROM alert_rules JOIN segment_series USING (metric, dimension, dimension_value)
    WHERE n >= 1 AND a >= 0 AND isfinite(a)),
{build_verdict_ctes("rule_id", "a", "n")}
SELECT rule_id, ts, destination, {FINITE_VALUE_SQL} AS value, low, up FROM verdicts WHERE is_alert
"""

SENDER_SPIKE_ALERTS = f"""
WITH series AS (
    SELECT user_id, time::DATE AS ts, count(*)::DOUBLE AS value
    FROM message_actions WHERE user_id IS NOT NULL GROUP BY 1, 2),
{build_verdict_ctes("user_id")}
SELECT user_id, ts AS event_date, value::BIGINT AS messages_sent, low, up FROM verdicts WHERE is_alert
"""

SILENCE_GAPS = f"""
WITH {_GRID},
counts AS (
    SELECT *
    FROM (SELECT ts, count(time) AS feed FROM grid LEFT JOIN feed_actions ON {BUCKET_SQL} = ts GROUP BY 1)
    JOIN (SELECT ts, count(time) AS sent FROM grid LEFT JOIN message_actions ON {BUCKET_SQL} = ts GROUP BY 1)
        USING (ts)),
running AS (
    SELECT *, sum(own) OVER (PARTITION BY source ORDER BY ts) AS rows_so_far
    FROM counts,
    LATERAL (VALUES ('feed', feed, sent), ('messenger', sent, feed)) AS sides(source, own, other))
SELECT source, min(ts) AS gap_start, max(ts) + INTERVAL 15 MINUTE AS gap_end, count(*) AS buckets,
       sum(other)::BIGINT AS other_rows
FROM running WHERE own = 0 GROUP BY source, rows_so_far
"""

SEASONAL_BUCKET_COMPARISON = f"""
WITH {events()}, {BUCKET_CTES},
shown AS (SELECT metric, ts, {FINITE_VALUE_SQL} AS value FROM series),
shifted AS (
    SELECT metric, ts + INTERVAL (days) DAY AS ts, days, value AS earlier FROM shown, range(1, 8) AS r(days))
SELECT metric, ts, value,
       max(earlier) FILTER (days = 1) AS day_ago, max(earlier) FILTER (days = 7) AS week_ago,
       median(earlier) AS usual, value / nullif(usual, 0) AS ratio
FROM shown LEFT JOIN shifted USING (metric, ts) GROUP BY metric, ts, value
"""

_POLISH_SWEEP = """
by_day_{n} AS (
    SELECT * REPLACE (
        residual - median(residual) OVER (PARTITION BY dimension, dimension_value, ts::DATE) AS residual)
    FROM sweep_{previous}),
sweep_{n} AS (
    SELECT * REPLACE (
        residual - median(residual) OVER (PARTITION BY dimension, dimension_value, ts::TIME) AS residual)
    FROM by_day_{n})"""

SEASONAL_MEDIAN_POLISH = f"""
WITH counted AS (
    SELECT dimension, dimension_value, {BUCKET_SQL} AS ts, count(*) AS n FROM feed_actions, {SEGMENTS_SQL}
    WHERE action = 'view' AND time::DATE BETWEEN DATE '2023-12-25' AND DATE '2024-01-29' GROUP BY 1, 2, 3),
cells AS (
    SELECT *, unnest(range(TIMESTAMP '2023-12-25', TIMESTAMP '2024-01-30', INTERVAL 15 MINUTE)) AS ts
    FROM (SELECT DISTINCT dimension, dimension_value FROM counted)),
sweep_0 AS (
    SELECT cells.*, coalesce(n, 0) AS views, coalesce(n, 0)::DOUBLE AS residual
    FROM cells LEFT JOIN counted USING (dimension, dimension_value, ts)),
{",".join(_POLISH_SWEEP.format(n=n, previous=n - 1) for n in range(1, 6))}
SELECT dimension, dimension_value, ts, views, views - residual AS baseline, residual FROM sweep_5
"""

ALERT_CHART_DELIVERY = f"""
WITH {events()}, history_series AS (WITH {BUCKET_CTES} FROM series),
series AS (
    SELECT run_at, history_series.*
    FROM generate_series(TIMESTAMP '2023-12-25 00:15:00', TIMESTAMP '2024-01-30 16:15:00', INTERVAL 15 MINUTE)
        AS runs(run_at)
    JOIN history_series ON ts >= run_at::DATE - 1 AND ts < run_at),
{build_verdict_ctes("run_at, metric", rows_ahead=2)},
notified AS (
    SELECT metric, alert_ts, min(run_at) AS run_at
    FROM (SELECT metric, run_at, max(ts) AS alert_ts FROM verdicts GROUP BY 1, 2 HAVING arg_max(is_alert, ts))
    GROUP BY 1, 2)
SELECT metric, alert_ts, run_at, ts, {FINITE_VALUE_SQL} AS value, low, up
FROM notified JOIN verdicts USING (metric, run_at)
"""

SCHEDULE_COVERAGE_AUDIT = f"""
WITH {_GRID},
owed AS (
    SELECT 'alerts' AS job_name, ts AS period_start, INTERVAL 15 MINUTE AS span FROM grid
    UNION ALL
    SELECT unnest(['report', 'mart']), ts, INTERVAL 1 DAY FROM grid WHERE ts = ts::DATE AND ts < '2024-01-30'),
handled AS (
    SELECT o.job_name, period_start, period_start + span AS period_end, count(run_id) AS runs,
           min(started_at) AS first_start, max(started_at) AS last_start
    FROM owed o LEFT JOIN job_runs r
        ON r.job_name = o.job_name AND started_at >= period_start + span AND started_at < period_start + 2 * span
    GROUP BY 1, 2, 3),
arrivals AS (SELECT time, ingested_at FROM feed_actions UNION ALL SELECT time, ingested_at FROM message_actions)
SELECT job_name, period_start, runs, ['missed', 'once', 'repeated'][least(runs, 2) + 1] AS status,
       epoch(first_start - period_end) AS wait_seconds, count(time) AS event_rows,
       count(time) FILTER (runs = 0 OR ingested_at > last_start) AS unseen_rows
FROM handled LEFT JOIN arrivals ON time >= period_start AND time < period_end
GROUP BY 1, 2, 3, 4, 5
"""
