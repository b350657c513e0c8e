, ev_versions AS (
    SELECT event_id, count(*) AS versions FROM (SELECT DISTINCT * FROM answer_events WHERE event_id IS NOT NULL)
    GROUP BY event_id
),
fb_versions AS (
    SELECT feedback_id, count(*) AS versions FROM (SELECT DISTINCT * FROM answer_feedback WHERE feedback_id IS NOT NULL)
    GROUP BY feedback_id
)
SELECT 'event' AS record_type, count(*) FILTER (WHERE versions > 1) AS conflicting_ids FROM ev_versions
UNION ALL SELECT 'feedback', count(*) FILTER (WHERE versions > 1) FROM fb_versions
