, flags AS (
    SELECT
        EXISTS (SELECT 1 FROM stage_users u WHERE u.user_id = e.user_id AND e.created_at < u.created_at) AS before_user,
        EXISTS (SELECT 1 FROM stage_workspaces w WHERE w.workspace_id = e.workspace_id AND e.event_date < w.signup_date)
            AS before_signup
    FROM stage_events e
)
SELECT count(*) FILTER (WHERE before_user) AS events_before_user_created_at,
       count(*) FILTER (WHERE before_signup) AS events_before_workspace_signup,
       count(*) FILTER (WHERE before_user OR before_signup) AS events_with_temporal_warning
FROM flags
