, asked AS (
    SELECT e.*, EXISTS (SELECT 1 FROM stage_feedback f WHERE f.event_id = e.event_id AND f.thumbs = -1) AS down
    FROM stage_events e WHERE user_id IS NOT NULL AND created_at IS NOT NULL
),
opening AS (
    SELECT *, coalesce(created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) > INTERVAL 30 MINUTE, true) AS opens
    FROM asked
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY created_at) AS sitting FROM opening
)
SELECT user_id, min(created_at) AS first_question_at, max(created_at) AS last_question_at, count(*) AS question_count,
       count(DISTINCT module_tag) AS module_count, count(*) FILTER (WHERE down) AS down_voted_count,
       max(CASE WHEN created_at = latest THEN down::INT ELSE 0 END) = 1 AS ended_in_down_vote
FROM (SELECT *, max(created_at) OVER (PARTITION BY user_id, sitting) AS latest FROM numbered)
GROUP BY user_id, sitting
