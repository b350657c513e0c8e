SELECT week_start, quality_score, event_count, valid_feedback_count, feedback_coverage, positive_feedback_rate,
       critical_issue_avoidance_rate, latency_slo_rate
FROM quality_weekly ORDER BY week_start
