, rated AS (
    SELECT CAST(date_trunc('week', e.event_date) AS DATE) AS week_start, e.module_tag, f.reason_tag, f.thumbs
    FROM stage_feedback f JOIN stage_events e ON e.event_id = f.event_id, anchor
    WHERE f.thumbs IS NOT NULL
      AND CAST(date_trunc('week', e.event_date) AS DATE) BETWEEN anchor.a - 49 AND anchor.a
),
mix AS (
    SELECT week_start, module_tag, reason_tag, count(*) AS rating_count,
           count(*) FILTER (WHERE thumbs = -1) AS negative_count
    FROM rated GROUP BY week_start, module_tag, reason_tag
)
SELECT *, negative_count::DOUBLE / nullif(sum(negative_count) OVER (PARTITION BY week_start, module_tag), 0)
       AS negative_share
FROM mix
