, closed AS (
    SELECT CAST(date_trunc('week', max(event_date) + 1) AS DATE) - 7 AS last_week FROM stage_events
),
answers AS (
    SELECT event_id, CAST(date_trunc('week', event_date) AS DATE) AS week_start
    FROM stage_events, closed WHERE date_trunc('week', event_date) <= last_week
),
ratings AS (
    SELECT a.week_start, greatest(0, (CAST(date_trunc('week', f.created_at) AS DATE) - a.week_start) // 7) AS delay
    FROM stage_feedback f JOIN answers a USING (event_id), closed
    WHERE f.thumbs IS NOT NULL AND date_trunc('week', f.created_at) <= last_week
),
triangle AS (
    SELECT w.week_start, j.j, (last_week - w.week_start) // 7 AS age,
           (SELECT count(*) FROM ratings r WHERE r.week_start = w.week_start AND r.delay <= j.j) AS c
    FROM (SELECT DISTINCT week_start FROM answers) w, closed, range(0, 1000) j(j)
    WHERE j.j <= (last_week - w.week_start) // 7
),
growth AS (
    SELECT t.j, coalesce(sum(n.c) / nullif(sum(t.c), 0), 1) AS g
    FROM triangle t JOIN triangle n ON n.week_start = t.week_start AND n.j = t.j + 1
    GROUP BY t.j
)
SELECT w.week_start, w.event_count, t.c AS rating_count,
       t.c * coalesce((SELECT product(g) FROM growth WHERE j >= t.age), 1) AS expected_rating_count
FROM (SELECT week_start, count(*) AS event_count FROM answers GROUP BY week_start) w
JOIN triangle t ON t.week_start = w.week_start AND t.j = t.age
