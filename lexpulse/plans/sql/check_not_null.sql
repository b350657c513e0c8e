, nn AS (
    SELECT 'stage_events' AS check_table, 'event_id' AS check_column, count(*) FILTER (WHERE event_id IS NULL) AS null_rows FROM stage_events
    UNION ALL SELECT 'stage_events', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM stage_events
    UNION ALL SELECT 'stage_events', 'module_tag', count(*) FILTER (WHERE module_tag IS NULL) FROM stage_events
    UNION ALL SELECT 'stage_feedback', 'feedback_id', count(*) FILTER (WHERE feedback_id IS NULL) FROM stage_feedback
    UNION ALL SELECT 'stage_feedback', 'event_id', count(*) FILTER (WHERE event_id IS NULL) FROM stage_feedback
    UNION ALL SELECT 'stage_users', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM stage_users
    UNION ALL SELECT 'stage_users', 'workspace_id', count(*) FILTER (WHERE workspace_id IS NULL) FROM stage_users
    UNION ALL SELECT 'stage_workspaces', 'workspace_id', count(*) FILTER (WHERE workspace_id IS NULL) FROM stage_workspaces
    UNION ALL SELECT 'enrich_events', 'event_id', count(*) FILTER (WHERE event_id IS NULL) FROM enrich_events
    UNION ALL SELECT 'module_weekly', 'week_start', count(*) FILTER (WHERE week_start IS NULL) FROM module_weekly
    UNION ALL SELECT 'module_weekly', 'module_tag', count(*) FILTER (WHERE module_tag IS NULL) FROM module_weekly
    UNION ALL SELECT 'workspace_health', 'workspace_id', count(*) FILTER (WHERE workspace_id IS NULL) FROM workspace_health
    UNION ALL SELECT 'quality_weekly', 'week_start', count(*) FILTER (WHERE week_start IS NULL) FROM quality_weekly
)
SELECT * FROM nn WHERE null_rows > 0
