, comments AS (
    SELECT f.feedback_id, f.user_id, f.thumbs, e.module_tag,
           list_transform(regexp_extract_all(f.free_text, '[\p{L}\p{M}]+'), lambda w: lower(w)) AS words
    FROM stage_feedback f JOIN stage_events e ON e.event_id = f.event_id
    WHERE f.thumbs IS NOT NULL AND regexp_matches(f.free_text, '[\p{L}\p{M}]')
),
totals AS (
    SELECT module_tag, count(*) FILTER (WHERE thumbs = -1) AS bad, count(*) FILTER (WHERE thumbs = 1) AS good
    FROM comments GROUP BY module_tag
),
used AS (SELECT DISTINCT feedback_id, user_id, thumbs, module_tag, unnest(words) AS word FROM comments),
counted AS (
    SELECT module_tag, word, count(*) FILTER (WHERE thumbs = -1) AS n, count(*) FILTER (WHERE thumbs = 1) AS p
    FROM used GROUP BY module_tag, word HAVING count(DISTINCT user_id) >= 5
)
SELECT c.module_tag, c.word, c.n AS negative_comment_count, c.p AS positive_comment_count,
       ln((n + 0.5) / (bad - n + 0.5)) - ln((p + 0.5) / (good - p + 0.5)) AS log_odds_ratio
FROM counted c JOIN totals t ON t.module_tag IS NOT DISTINCT FROM c.module_tag
