, kept_users AS (SELECT DISTINCT user_id FROM stage_users WHERE workspace_id IS NOT NULL),
known AS (SELECT e.*, k.user_id IS NOT NULL AS is_known FROM stage_events e LEFT JOIN kept_users k ON k.user_id = e.user_id)
SELECT DISTINCT 'stage_users' AS source_table, user_id AS record_id, 'missing_workspace' AS reason
FROM stage_users WHERE user_id NOT IN (SELECT user_id FROM kept_users)
UNION ALL
SELECT DISTINCT 'stage_workspaces', workspace_id, 'unlisted_country'
FROM stage_workspaces WHERE country NOT IN ('IT', 'DE', 'ES', 'UNKNOWN')
UNION ALL SELECT 'stage_events', event_id, 'missing_user' FROM known WHERE user_id IS NULL
UNION ALL SELECT 'stage_events', event_id, 'unknown_user' FROM known WHERE user_id IS NOT NULL AND NOT is_known
UNION ALL SELECT 'stage_events', event_id, 'missing_module' FROM known WHERE module_tag IS NULL
UNION ALL SELECT 'stage_events', event_id, 'unlisted_module' FROM known
WHERE module_tag NOT IN ('civile', 'penale', 'tributario', 'lavoro', 'amministrativo', 'societario')
