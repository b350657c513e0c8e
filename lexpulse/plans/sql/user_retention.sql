, active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week
    FROM stage_events WHERE user_id IS NOT NULL AND event_date IS NOT NULL
),
homes AS (
    SELECT DISTINCT u.user_id, w.plan FROM stage_users u JOIN stage_workspaces w ON w.workspace_id = u.workspace_id
),
cohorts AS (
    SELECT a.user_id, any_value(h.plan) AS plan, min(a.week) AS cohort_week
    FROM active a LEFT JOIN homes h ON h.user_id = a.user_id GROUP BY a.user_id
),
sizes AS (SELECT cohort_week, plan, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week, plan)
SELECT c.cohort_week, c.plan, CAST((a.week - c.cohort_week) / 7 AS INTEGER) AS weeks_since_start,
       any_value(s.cohort_users) AS cohort_users, count(*) AS active_users,
       count(*)::DOUBLE / any_value(s.cohort_users) AS retention_rate
FROM cohorts c JOIN active a ON a.user_id = c.user_id
JOIN sizes s ON s.cohort_week = c.cohort_week AND s.plan IS NOT DISTINCT FROM c.plan
GROUP BY c.cohort_week, c.plan, a.week
