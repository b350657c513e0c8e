, placed AS (
    SELECT e.event_id, e.module_tag, w.country AS jurisdiction, e.created_at
    FROM stage_events e LEFT JOIN stage_workspaces w ON w.workspace_id = e.workspace_id
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY module_tag, jurisdiction) AS stratum_size,
           row_number() OVER (PARTITION BY module_tag, jurisdiction ORDER BY md5(event_id), event_id) AS place
    FROM placed
)
SELECT event_id, module_tag, jurisdiction, created_at, stratum_size,
       stratum_size::DOUBLE / least(stratum_size, 50) AS review_weight
FROM ranked WHERE place <= 50
