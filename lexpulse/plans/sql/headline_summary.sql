SELECT
    max(week_start) AS latest_week_start,
    arg_max(quality_score, week_start) AS latest_quality_score,
    arg_max(positive_feedback_rate, week_start) AS latest_positive_feedback_rate,
    arg_max(critical_issue_avoidance_rate, week_start) AS latest_critical_issue_avoidance_rate,
    arg_max(feedback_coverage, week_start) AS latest_feedback_coverage,
    arg_max(valid_feedback_count, week_start) AS latest_valid_feedback_count,
    arg_max(quality_score, week_start) - arg_min(quality_score, week_start) AS score_change_since_first_week,
    min(week_start) AS first_week_start,
    max(week_end) AS last_week_end,
    max(dataset_anchor_date) AS dataset_anchor_date,
    bool_and(is_calendar_complete_week) AS all_weeks_complete
FROM quality_weekly
