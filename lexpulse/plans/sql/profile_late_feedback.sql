, joined AS (
    SELECT CAST(date_trunc('week', e.event_date) AS DATE) AS week_start, f.created_at AS given_at
    FROM stage_feedback f JOIN stage_events e ON e.event_id = f.event_id
    WHERE e.event_date IS NOT NULL
)
SELECT week_start, count(*) AS feedback_records,
       count(*) FILTER (WHERE CAST(given_at AS DATE) > week_start + 6) AS late_records,
       count(*) FILTER (WHERE given_at IS NULL) AS undated_records,
       (count(*) FILTER (WHERE CAST(given_at AS DATE) > week_start + 6))::DOUBLE / count(*) AS late_share
FROM joined GROUP BY week_start
