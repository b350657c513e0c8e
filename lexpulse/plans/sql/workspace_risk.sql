SELECT workspace_id, risk_score, risk_confidence, satisfaction_deterioration, performance_deterioration,
       relative_engagement_deterioration, plan, country
FROM workspace_health WHERE risk_score IS NOT NULL
ORDER BY risk_score DESC, risk_confidence, workspace_id
