SELECT count(*) AS events_with_multiple_feedback FROM (
    SELECT f.event_id FROM stage_feedback f
    WHERE EXISTS (SELECT 1 FROM stage_events e WHERE e.event_id = f.event_id)
    GROUP BY f.event_id HAVING count(DISTINCT f.feedback_id) >= 2
)
