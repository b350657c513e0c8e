SELECT
    CASE grouping(plan, country) WHEN 0 THEN 'plan_country' WHEN 1 THEN 'plan' ELSE 'total' END AS level,
    plan, country,
    count(*) AS workspaces,
    count(risk_score) AS scored_workspaces,
    CAST(sum(recent_event_count) AS BIGINT) AS recent_events,
    CAST(sum(previous_event_count) AS BIGINT) AS previous_events,
    avg(risk_score) AS mean_risk_score,
    count(*) FILTER (WHERE risk_confidence = 'high') AS high_confidence
FROM workspace_health
GROUP BY ROLLUP (plan, country)
