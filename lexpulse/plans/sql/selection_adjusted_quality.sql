, strata AS (
    SELECT week_start, count(*) AS n, sum(valid_feedback_count) AS v, sum(positive_feedback_count) AS p
    FROM enrich_events, (SELECT date_trunc('week', max(event_date)) AS a FROM stage_events)
    WHERE week_start BETWEEN a - INTERVAL 49 DAY AND a
    GROUP BY week_start, module_tag, plan,
             CASE WHEN response_latency_ms IS NULL THEN 'unknown' WHEN response_latency_ms <= 5000 THEN 'fast' ELSE 'slow' END
)
SELECT week_start, CAST(sum(n) AS BIGINT) AS event_count, CAST(sum(v) AS BIGINT) AS valid_feedback_count,
       sum(p) / nullif(sum(v), 0) AS positive_feedback_rate,
       sum(n * p / v) FILTER (WHERE v > 0) / nullif(sum(n) FILTER (WHERE v > 0), 0) AS adjusted_positive_rate,
       coalesce(sum(n) FILTER (WHERE v > 0), 0) / sum(n) AS represented_share
FROM strata GROUP BY week_start
