, wsp AS (
    SELECT workspace_id,
        coalesce(sum(valid_feedback_count) FILTER (WHERE is_recent), 0) AS n1,
        coalesce(sum(positive_feedback_count) FILTER (WHERE is_recent), 0) AS s1,
        coalesce(sum(valid_feedback_count) FILTER (WHERE is_previous), 0) AS n0,
        coalesce(sum(positive_feedback_count) FILTER (WHERE is_previous), 0) AS s0
    FROM windowed GROUP BY workspace_id
),
nw_in AS (
    SELECT w.workspace_id, coalesce(p.n1, 0) AS n1, coalesce(p.s1, 0) AS s1, coalesce(p.n0, 0) AS n0, coalesce(p.s0, 0) AS s0
    FROM stage_workspaces w LEFT JOIN wsp p ON p.workspace_id = w.workspace_id
)
, nw_base AS (
    SELECT *, s1::DOUBLE / nullif(n1, 0) AS p1, s0::DOUBLE / nullif(n0, 0) AS p0, 1.959963984540054 AS z FROM nw_in
),
nw_bounds AS (
    SELECT *,
        least(1.0, greatest(0.0, (p1 + z*z/(2*n1) - z*sqrt(p1*(1-p1)/n1 + z*z/(4*n1*n1))) / (1 + z*z/n1))) AS l1,
        least(1.0, greatest(0.0, (p1 + z*z/(2*n1) + z*sqrt(p1*(1-p1)/n1 + z*z/(4*n1*n1))) / (1 + z*z/n1))) AS u1,
        least(1.0, greatest(0.0, (p0 + z*z/(2*n0) - z*sqrt(p0*(1-p0)/n0 + z*z/(4*n0*n0))) / (1 + z*z/n0))) AS l0,
        least(1.0, greatest(0.0, (p0 + z*z/(2*n0) + z*sqrt(p0*(1-p0)/n0 + z*z/(4*n0*n0))) / (1 + z*z/n0))) AS u0
    FROM nw_base
),
nw AS (
    SELECT *,
        CASE WHEN n1 > 0 AND n0 > 0 THEN 100.0 * (p1 - p0) END AS change_pp,
        CASE WHEN n1 > 0 AND n0 > 0 THEN 100.0 * least(1.0, greatest(-1.0,
            (p1 - p0) - sqrt((p1 - l1) * (p1 - l1) + (u0 - p0) * (u0 - p0)))) END AS ci_low_pp,
        CASE WHEN n1 > 0 AND n0 > 0 THEN 100.0 * least(1.0, greatest(-1.0,
            (p1 - p0) + sqrt((u1 - p1) * (u1 - p1) + (p0 - l0) * (p0 - l0)))) END AS ci_high_pp
    FROM nw_bounds
)
SELECT workspace_id, CAST(n1 AS BIGINT) AS recent_valid_feedback_count, CAST(n0 AS BIGINT) AS previous_valid_feedback_count,
    change_pp AS positive_rate_change_pp, ci_low_pp, ci_high_pp,
    CASE WHEN ci_high_pp < 0 THEN 'supported deterioration' ELSE 'directional only' END AS evidence
FROM nw
