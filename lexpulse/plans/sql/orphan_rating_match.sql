, orphans AS (
    SELECT * FROM stage_feedback f
    WHERE thumbs IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL
      AND event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM stage_events)
),
latest AS (
    SELECT o.feedback_id, arg_max(e, (e.created_at, e.event_id)) AS e
    FROM orphans o JOIN stage_events e ON e.user_id = o.user_id AND e.created_at <= o.created_at
    GROUP BY o.feedback_id
)
SELECT o.feedback_id, o.user_id, o.thumbs, o.event_id AS unknown_event_id, l.e.event_id AS matched_event_id,
       l.e.module_tag AS module_tag, (epoch_us(o.created_at) - epoch_us(l.e.created_at)) // 1000000 AS seconds_since_answer
FROM orphans o LEFT JOIN latest l USING (feedback_id)
