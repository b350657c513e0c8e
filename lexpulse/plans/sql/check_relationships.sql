SELECT 'stage_events' AS check_table, e.user_id, count(*) AS row_count
FROM stage_events e WHERE e.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stage_users u WHERE u.user_id = e.user_id)
GROUP BY e.user_id
UNION ALL
SELECT 'enrich_events', e.user_id, count(*)
FROM enrich_events e WHERE e.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stage_users u WHERE u.user_id = e.user_id)
GROUP BY e.user_id
