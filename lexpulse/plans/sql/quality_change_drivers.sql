, rated AS (
    SELECT module_tag, country, plan, is_recent, sum(valid_feedback_count) AS n, sum(positive_feedback_count) AS s
    FROM windowed GROUP BY ALL HAVING sum(valid_feedback_count) > 0
),
overall AS (
    SELECT sum(n) FILTER (WHERE NOT is_recent) AS all0, sum(n) FILTER (WHERE is_recent) AS all1,
           sum(s) FILTER (WHERE NOT is_recent) / sum(n) FILTER (WHERE NOT is_recent) AS average
    FROM rated
),
segments AS (
    SELECT module_tag, country, plan,
           coalesce(sum(n) FILTER (WHERE NOT is_recent), 0) AS n0, coalesce(sum(n) FILTER (WHERE is_recent), 0) AS n1,
           sum(s / n) FILTER (WHERE NOT is_recent) AS p0, sum(s / n) FILTER (WHERE is_recent) AS p1
    FROM rated GROUP BY module_tag, country, plan
)
SELECT module_tag, country, plan,
       CAST(n0 AS BIGINT) AS previous_valid_feedback_count, CAST(n1 AS BIGINT) AS recent_valid_feedback_count,
       p0 AS previous_positive_feedback_rate, p1 AS recent_positive_feedback_rate,
       CASE WHEN all0 > 0 AND all1 > 0 THEN CASE WHEN n1 = 0 THEN 0 ELSE 100 * n1 / all1 * (p1 - coalesce(p0, average)) END END
           AS rate_effect_pp,
       CASE WHEN all0 > 0 AND all1 > 0 THEN 100 * (n1 / all1 - n0 / all0) * (coalesce(p0, average) - average) END AS mix_effect_pp
FROM segments, overall
