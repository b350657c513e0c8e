SELECT workspace_id, risk_score, available_risk_components FROM workspace_health
WHERE (risk_score IS NOT NULL AND available_risk_components <> 3)
   OR (risk_score IS NULL AND available_risk_components = 3)
   OR available_risk_components NOT BETWEEN 0 AND 3
   OR (risk_score IS NOT NULL AND satisfaction_deterioration IS NOT NULL AND performance_deterioration IS NOT NULL
       AND relative_engagement_deterioration IS NOT NULL
       AND abs(risk_score - 100.0 * (0.5 * satisfaction_deterioration + 0.3 * performance_deterioration
                                     + 0.2 * relative_engagement_deterioration)) > 1e-9)
