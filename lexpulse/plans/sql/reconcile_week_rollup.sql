, rolled AS (
    SELECT week_start,
        CAST(sum(event_count) AS BIGINT) AS event_count,
        CAST(sum(valid_feedback_count) AS BIGINT) AS valid_feedback_count,
        CAST(sum(positive_feedback_count) AS BIGINT) AS positive_feedback_count,
        CAST(sum(critical_issue_count) AS BIGINT) AS critical_issue_count,
        CAST(sum(valid_latency_count) AS BIGINT) AS valid_latency_count,
        CAST(sum(latency_slo_event_count) AS BIGINT) AS latency_slo_event_count,
        sum(feedback_coverage * event_count) / nullif(sum(event_count), 0) AS feedback_coverage,
        sum(retrieval_coverage * event_count) / nullif(sum(event_count), 0) AS retrieval_coverage,
        sum(positive_feedback_count)::DOUBLE / nullif(sum(valid_feedback_count), 0) AS positive_feedback_rate,
        sum(latency_slo_event_count)::DOUBLE / nullif(sum(valid_latency_count), 0) AS latency_slo_rate
    FROM module_weekly GROUP BY week_start
),
cells AS (
    SELECT q.week_start, c.column_name, c.e AS expected_value, c.a AS actual_value
    FROM quality_weekly q JOIN rolled r ON r.week_start = q.week_start,
    LATERAL (VALUES
        ('event_count', q.event_count::DOUBLE, r.event_count::DOUBLE),
        ('valid_feedback_count', q.valid_feedback_count::DOUBLE, r.valid_feedback_count::DOUBLE),
        ('positive_feedback_count', q.positive_feedback_count::DOUBLE, r.positive_feedback_count::DOUBLE),
        ('critical_issue_count', q.critical_issue_count::DOUBLE, r.critical_issue_count::DOUBLE),
        ('valid_latency_count', q.valid_latency_count::DOUBLE, r.valid_latency_count::DOUBLE),
        ('latency_slo_event_count', q.latency_slo_event_count::DOUBLE, r.latency_slo_event_count::DOUBLE),
        ('feedback_coverage', q.feedback_coverage, r.feedback_coverage),
        ('retrieval_coverage', q.retrieval_coverage, r.retrieval_coverage),
        ('positive_feedback_rate', q.positive_feedback_rate, r.positive_feedback_rate),
        ('latency_slo_rate', q.latency_slo_rate, r.latency_slo_rate)
    ) AS c(column_name, e, a)
)
SELECT week_start, column_name, 'differs' AS kind, expected_value, actual_value FROM cells
WHERE NOT ((expected_value IS NULL AND actual_value IS NULL)
       OR (expected_value IS NOT NULL AND actual_value IS NOT NULL
           AND abs(expected_value - actual_value)
               <= greatest(1e-9 * greatest(abs(expected_value), abs(actual_value)), 1e-9)))
UNION ALL
SELECT q.week_start, NULL, 'missing', NULL, NULL FROM quality_weekly q
WHERE NOT EXISTS (SELECT 1 FROM rolled r WHERE r.week_start = q.week_start)
UNION ALL
SELECT r.week_start, NULL, 'extra', NULL, NULL FROM rolled r
WHERE NOT EXISTS (SELECT 1 FROM quality_weekly q WHERE q.week_start = r.week_start)
