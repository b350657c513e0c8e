SELECT
    (SELECT count(*) FROM stage_feedback f WHERE f.event_id IS NULL
        OR NOT EXISTS (SELECT 1 FROM stage_events e WHERE e.event_id = f.event_id)) AS orphan_feedback,
    (SELECT count(*) FROM workspace_users u WHERE u.workspace_id IS NULL
        OR NOT EXISTS (SELECT 1 FROM workspaces w WHERE w.workspace_id = u.workspace_id)) AS users_missing_workspace,
    (SELECT count(*) FROM stage_events e WHERE e.workspace_id IS NULL
        OR NOT EXISTS (SELECT 1 FROM workspaces w WHERE w.workspace_id = e.workspace_id)) AS events_missing_workspace
