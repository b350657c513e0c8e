, gone AS (SELECT DISTINCT user_id FROM workspace_users WHERE is_deleted),
cells AS (
    SELECT 'answer_events' AS table_name, 'user_id' AS column_name, user_id, user_id AS value FROM answer_events
    UNION ALL SELECT 'answer_feedback', 'user_id', user_id, user_id FROM answer_feedback
    UNION ALL SELECT 'answer_feedback', 'free_text', user_id, free_text FROM answer_feedback
    UNION ALL SELECT 'workspace_users', 'user_id', user_id, user_id FROM workspace_users
)
SELECT table_name, column_name, count(*) AS row_count,
       count(value) FILTER (WHERE user_id IN (SELECT user_id FROM gone)) AS changed_values,
       count(DISTINCT value) FILTER (WHERE column_name = 'user_id' OR user_id IS NULL
                                     OR user_id NOT IN (SELECT user_id FROM gone)) AS distinct_values
FROM cells GROUP BY table_name, column_name
