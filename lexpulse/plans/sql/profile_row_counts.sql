SELECT 'answer_events' AS table_name, count(*) AS raw_rows, count(DISTINCT event_id) AS distinct_keys FROM answer_events
UNION ALL SELECT 'answer_feedback', count(*), count(DISTINCT feedback_id) FROM answer_feedback
UNION ALL SELECT 'workspace_users', count(*), count(DISTINCT user_id) FROM workspace_users
UNION ALL SELECT 'workspaces', count(*), count(DISTINCT workspace_id) FROM workspaces
