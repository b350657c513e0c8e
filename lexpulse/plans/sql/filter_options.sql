SELECT DISTINCT 'plan' AS option_field, plan AS option_value FROM stage_workspaces WHERE plan IS NOT NULL
UNION
SELECT DISTINCT 'country', country FROM stage_workspaces WHERE country IS NOT NULL
ORDER BY option_field, option_value
