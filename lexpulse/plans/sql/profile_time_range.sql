SELECT min(created_at) AS min_created_at, max(created_at) AS max_created_at,
       count(*) FILTER (WHERE created_at IS NULL) AS rows_without_time
FROM stage_events
