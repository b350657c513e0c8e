SELECT 'event_feedback_counts' AS failure, event_id AS grain_1, CAST(NULL AS VARCHAR) AS grain_2
FROM enrich_events
WHERE valid_feedback_count <> positive_feedback_count + negative_feedback_count
   OR critical_issue_count <> wrong_answer_count + hallucination_count
   OR critical_issue_count > valid_feedback_count
   OR least(feedback_record_count, valid_feedback_count, positive_feedback_count, negative_feedback_count,
            critical_issue_count, wrong_answer_count, hallucination_count) < 0
UNION ALL
SELECT 'module_week_feedback_counts', strftime(week_start, '%Y-%m-%d'), module_tag
FROM module_weekly
WHERE valid_feedback_count <> positive_feedback_count + negative_feedback_count
   OR critical_issue_count <> wrong_answer_count + hallucination_count
   OR critical_issue_count > valid_feedback_count
