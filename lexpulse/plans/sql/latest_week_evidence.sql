SELECT module_tag, event_count, valid_feedback_count, feedback_coverage, positive_feedback_rate,
       critical_issue_rate, p95_latency_ms
FROM module_weekly WHERE week_start = (SELECT max(week_start) FROM module_weekly)
ORDER BY positive_feedback_rate ASC NULLS LAST, event_count DESC
