SELECT 'stage_events' AS check_table, 'event_id' AS check_column, event_id AS value, count(*) AS row_count
FROM stage_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL SELECT 'stage_feedback', 'feedback_id', feedback_id, count(*) FROM stage_feedback
  WHERE feedback_id IS NOT NULL GROUP BY feedback_id HAVING count(*) > 1
UNION ALL SELECT 'stage_users', 'user_id', user_id, count(*) FROM stage_users
  WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL SELECT 'stage_workspaces', 'workspace_id', workspace_id, count(*) FROM stage_workspaces
  WHERE workspace_id IS NOT NULL GROUP BY workspace_id HAVING count(*) > 1
UNION ALL SELECT 'enrich_events', 'event_id', event_id, count(*) FROM enrich_events
  WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL SELECT 'workspace_health', 'workspace_id', workspace_id, count(*) FROM workspace_health
  WHERE workspace_id IS NOT NULL GROUP BY workspace_id HAVING count(*) > 1
UNION ALL SELECT 'quality_weekly', 'week_start', strftime(week_start, '%Y-%m-%d'), count(*) FROM quality_weekly
  WHERE week_start IS NOT NULL GROUP BY week_start HAVING count(*) > 1
