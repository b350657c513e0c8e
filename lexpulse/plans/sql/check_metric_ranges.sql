SELECT 'module_positive_feedback_rate' AS failure, strftime(week_start, '%Y-%m-%d') AS grain_1, module_tag AS grain_2
FROM module_weekly WHERE positive_feedback_rate NOT BETWEEN 0 AND 1
UNION ALL SELECT 'module_critical_issue_rate', strftime(week_start, '%Y-%m-%d'), module_tag
FROM module_weekly WHERE critical_issue_rate NOT BETWEEN 0 AND 1
UNION ALL SELECT 'module_latency_slo_rate', strftime(week_start, '%Y-%m-%d'), module_tag
FROM module_weekly WHERE latency_slo_rate NOT BETWEEN 0 AND 1
UNION ALL SELECT 'weekly_quality_score', strftime(week_start, '%Y-%m-%d'), NULL
FROM quality_weekly WHERE quality_score NOT BETWEEN 0 AND 100
UNION ALL SELECT 'workspace_risk_score', workspace_id, NULL
FROM workspace_health WHERE risk_score NOT BETWEEN 0 AND 100
