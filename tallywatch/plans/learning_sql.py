"""DuckDB reference SQL for the detector tuning query."""

from tallywatch.plans.shared_sql import BUCKET_CTES, events, build_verdict_ctes

DETECTOR_TUNING = f"""
WITH settings AS (
    SELECT a::DOUBLE AS a, n FROM unnest([1.5, 2, 3, 4, 6]) AS factors(a), unnest([5, 9, 13]) AS lengths(n)),
series AS (SELECT * FROM settings, (WITH {events()}, {BUCKET_CTES} FROM series)),
{build_verdict_ctes("a, n, metric", "a", "n")},
outcomes AS (
    SELECT a, n, bool_or(is_alert) AS alerts, EXISTS (
        FROM incidents
        WHERE started_at < ts + INTERVAL 15 MINUTE
            AND coalesce(ended_at, started_at + INTERVAL 1 HOUR) > ts) AS is_incident
    FROM verdicts GROUP BY a, n, ts),
scores AS (
    SELECT a, n, count(*) FILTER (alerts AND is_incident) AS tp,
           count(*) FILTER (alerts AND NOT is_incident) AS fp,
           count(*) FILTER (is_incident AND NOT alerts) AS fn,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM settings LEFT JOIN outcomes USING (a, n) GROUP BY 1, 2)
SELECT *, row_number() OVER (ORDER BY f1 DESC, a, n) = 1 AS is_best FROM scores
"""
