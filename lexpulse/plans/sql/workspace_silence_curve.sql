, active AS (
    SELECT workspace_id, CAST(date_trunc('week', min(event_date)) AS DATE) AS first, CAST(date_trunc('week', max(event_date)) AS DATE) AS last
    FROM stage_events WHERE event_date IS NOT NULL GROUP BY workspace_id
),
lives AS (
    SELECT w.plan, (last - first) // 7 AS weeks_active,
           CAST(date_trunc('week', (SELECT max(event_date) FROM stage_events)) AS DATE) - last > 14 AS silent
    FROM active JOIN stage_workspaces w USING (workspace_id)
),
steps AS (
    SELECT a.plan, a.weeks_active, a.silenced_count,
           (SELECT count(*) FROM lives l WHERE l.plan IS NOT DISTINCT FROM a.plan AND l.weeks_active >= a.weeks_active) AS workspace_count
    FROM (SELECT plan, weeks_active, count(*) FILTER (WHERE silent) AS silenced_count FROM lives GROUP BY ALL) a
)
SELECT plan, weeks_active, workspace_count, silenced_count,
       (SELECT product(1 - s.silenced_count / s.workspace_count) FROM steps s
        WHERE s.plan IS NOT DISTINCT FROM a.plan AND s.weeks_active <= a.weeks_active) AS active_share
FROM steps a
