SELECT module_tag, count(*) AS event_count FROM stage_events
WHERE module_tag IS NOT NULL AND module_tag NOT IN ('civile', 'penale', 'tributario', 'lavoro', 'amministrativo', 'societario')
GROUP BY module_tag
