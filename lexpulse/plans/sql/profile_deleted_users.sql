SELECT
    (SELECT count(*) FROM workspace_users WHERE is_deleted) AS deleted_users,
    (SELECT count(*) FROM stage_events e WHERE e.user_id IN (SELECT user_id FROM workspace_users WHERE is_deleted))
        AS events_from_deleted_users
