, wil AS (
    SELECT week_start, module_tag, valid_feedback_count, positive_feedback_count, positive_feedback_rate,
           positive_feedback_rate AS p, valid_feedback_count::DOUBLE AS n, 1.959963984540054 AS z
    FROM module_weekly
)
SELECT week_start, module_tag, valid_feedback_count, positive_feedback_count, positive_feedback_rate,
    CASE WHEN n > 0 THEN least(1.0, greatest(0.0,
        (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n))) END AS wilson_low,
    CASE WHEN n > 0 THEN least(1.0, greatest(0.0,
        (p + z * z / (2 * n) + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n))) END AS wilson_high
FROM wil
