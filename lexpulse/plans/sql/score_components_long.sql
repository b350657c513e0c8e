SELECT week_start, 'Positive feedback' AS component, positive_feedback_rate AS rate FROM quality_weekly
UNION ALL SELECT week_start, 'Critical issue avoidance', critical_issue_avoidance_rate FROM quality_weekly
UNION ALL SELECT week_start, 'Latency within 5s', latency_slo_rate FROM quality_weekly
