SELECT workspace_id, risk_score, risk_confidence, plan, country, firm_size_bucket, recent_event_count,
       previous_event_count, recent_valid_feedback_count, satisfaction_deterioration, performance_deterioration,
       relative_engagement_deterioration
FROM workspace_health
WHERE risk_score IS NOT NULL AND risk_confidence IN ('high', 'medium', 'low')
  AND plan IS NOT NULL AND country IS NOT NULL
ORDER BY risk_score DESC
