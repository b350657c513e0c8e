, records AS (
    SELECT 'answers' AS feed, event_date AS day FROM stage_events
    UNION ALL
    SELECT 'ratings', CAST(created_at AS DATE) FROM stage_feedback
),
days AS (
    SELECT feed, CAST(unnest(generate_series(anchor.a - 49, anchor.d, INTERVAL 1 DAY)) AS DATE) AS day
    FROM anchor, (VALUES ('answers'), ('ratings')) AS feeds(feed)
),
volumes AS (
    SELECT feed, day,
           (SELECT count(*) FROM records r WHERE r.feed = days.feed AND r.day = days.day) AS record_count,
           (SELECT count(*) FROM records r WHERE r.feed = days.feed
             AND r.day IN (days.day - 7, days.day - 14, days.day - 21, days.day - 28)) / 4.0 AS usual_count
    FROM days
)
SELECT feed, day, record_count, CAST(usual_count AS DOUBLE) AS usual_count,
       record_count::DOUBLE / nullif(usual_count, 0) AS volume_ratio
FROM volumes
