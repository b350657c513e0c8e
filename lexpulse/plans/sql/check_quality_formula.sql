SELECT week_start, quality_score FROM quality_weekly
WHERE positive_feedback_rate IS NULL OR critical_issue_avoidance_rate IS NULL OR latency_slo_rate IS NULL
   OR quality_score IS NULL
   OR abs(quality_score - 100.0 * (0.5 * positive_feedback_rate + 0.3 * critical_issue_avoidance_rate
                                   + 0.2 * latency_slo_rate)) > 1e-9
