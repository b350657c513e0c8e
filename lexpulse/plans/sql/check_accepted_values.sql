SELECT 'stage_events' AS check_table, 'module_tag' AS check_column, module_tag AS value, count(*) AS row_count
FROM stage_events
WHERE module_tag IS NOT NULL AND module_tag NOT IN ('civile', 'penale', 'tributario', 'lavoro', 'amministrativo', 'societario')
GROUP BY module_tag
UNION ALL SELECT 'stage_feedback', 'thumbs', CAST(thumbs AS VARCHAR), count(*) FROM stage_feedback
  WHERE thumbs IS NOT NULL AND thumbs NOT IN (-1, 1) GROUP BY thumbs
UNION ALL SELECT 'stage_workspaces', 'country', country, count(*) FROM stage_workspaces
  WHERE country IS NOT NULL AND country NOT IN ('IT', 'DE', 'ES', 'UNKNOWN') GROUP BY country
UNION ALL SELECT 'workspace_health', 'risk_confidence', risk_confidence, count(*) FROM workspace_health
  WHERE risk_confidence IS NOT NULL AND risk_confidence NOT IN ('high', 'medium', 'low') GROUP BY risk_confidence
