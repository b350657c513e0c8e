, ev_ids AS (SELECT event_id, count(*) AS n FROM answer_events GROUP BY event_id),
fb_ids AS (SELECT feedback_id, count(*) AS n FROM answer_feedback GROUP BY feedback_id)
SELECT 'event' AS record_type, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows,
       count(*) FILTER (WHERE n > 1) AS ids_repeated FROM ev_ids
UNION ALL
SELECT 'feedback', CAST(coalesce(sum(n - 1), 0) AS BIGINT), count(*) FILTER (WHERE n > 1) FROM fb_ids
