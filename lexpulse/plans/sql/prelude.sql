-- Staged, enriched and anchor relations over the raw tables, written for DuckDB.
-- Query bodies in this folder select from these relations.
WITH
ev_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY created_at DESC NULLS LAST, user_id ASC NULLS LAST, workspace_id ASC NULLS LAST,
                 module_tag ASC NULLS LAST, response_latency_ms ASC NULLS LAST, response_tokens ASC NULLS LAST,
                 retrieved_chunks ASC NULLS LAST, is_cached ASC NULLS LAST, ingested_at ASC NULLS LAST
    ) AS rn
    FROM answer_events
    WHERE event_id IS NOT NULL
),
kept_events AS (SELECT * EXCLUDE (rn) FROM ev_ranked WHERE rn = 1),
stage_events AS (
    SELECT
        event_id, user_id, workspace_id,
        module_tag AS module_tag_raw,
        CASE WHEN lower(trim(module_tag, ' ')) = 'civil' THEN 'civile' ELSE lower(trim(module_tag, ' ')) END AS module_tag,
        response_latency_ms AS response_latency_ms_raw,
        CASE WHEN response_latency_ms >= 0 THEN response_latency_ms END AS response_latency_ms,
        response_latency_ms >= 0 AS is_valid_latency,
        response_tokens, retrieved_chunks, is_cached,
        timezone('UTC', created_at) AS created_at,
        CAST(timezone('UTC', created_at) AS DATE) AS event_date
    FROM kept_events
),
fb_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY feedback_id
        ORDER BY created_at DESC NULLS LAST, event_id ASC NULLS LAST, user_id ASC NULLS LAST, thumbs ASC NULLS LAST,
                 reason_tag ASC NULLS LAST, ingested_at ASC NULLS LAST
    ) AS rn
    FROM answer_feedback
    WHERE feedback_id IS NOT NULL
),
kept_feedback AS (SELECT * EXCLUDE (rn) FROM fb_ranked WHERE rn = 1),
stage_feedback AS (
    SELECT
        feedback_id, event_id, user_id,
        thumbs AS thumbs_raw,
        CASE WHEN thumbs IN (-1, 1) THEN thumbs END AS thumbs,
        thumbs IN (-1, 1) AS is_valid_thumbs,
        nullif(lower(trim(reason_tag, ' ')), '') AS reason_tag,
        free_text,
        timezone('UTC', created_at) AS created_at
    FROM kept_feedback
),
stage_users AS (
    SELECT
        user_id, workspace_id,
        lower(trim(role, ' ')) AS user_role,
        CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN timezone('UTC', TRY_CAST(
                 CASE WHEN regexp_matches(created_at, '(Z|[+-]\d{2}:\d{2})$') THEN created_at ELSE created_at || '+00:00' END
                 AS TIMESTAMPTZ))
        END AS created_at,
        is_deleted
    FROM workspace_users
),
stage_workspaces AS (
    SELECT
        workspace_id,
        upper(trim(country, ' ')) AS country_raw,
        CASE WHEN upper(trim(country, ' ')) IS NULL OR upper(trim(country, ' ')) = '' THEN 'UNKNOWN'
             ELSE upper(trim(country, ' ')) END AS country,
        lower(trim(plan, ' ')) AS plan,
        lower(trim(firm_size_bucket, ' ')) AS firm_size_bucket,
        signup_date
    FROM workspaces
),
fb_counts AS (
    SELECT
        event_id,
        count(*) AS feedback_record_count,
        count(thumbs) AS valid_feedback_count,
        count(*) FILTER (WHERE thumbs = 1) AS positive_feedback_count,
        count(*) FILTER (WHERE thumbs = -1) AS negative_feedback_count,
        count(*) FILTER (WHERE thumbs IS NOT NULL AND reason_tag IN ('wrong_answer', 'hallucination')) AS critical_issue_count,
        count(*) FILTER (WHERE thumbs IS NOT NULL AND reason_tag = 'wrong_answer') AS wrong_answer_count,
        count(*) FILTER (WHERE thumbs IS NOT NULL AND reason_tag = 'hallucination') AS hallucination_count
    FROM stage_feedback
    GROUP BY event_id
),
enrich_events AS (
    SELECT
        e.*,
        CAST(date_trunc('week', e.event_date) AS DATE) AS week_start,
        coalesce(f.feedback_record_count, 0) AS feedback_record_count,
        coalesce(f.valid_feedback_count, 0) AS valid_feedback_count,
        coalesce(f.positive_feedback_count, 0) AS positive_feedback_count,
        coalesce(f.negative_feedback_count, 0) AS negative_feedback_count,
        coalesce(f.critical_issue_count, 0) AS critical_issue_count,
        coalesce(f.wrong_answer_count, 0) AS wrong_answer_count,
        coalesce(f.hallucination_count, 0) AS hallucination_count,
        u.user_role,
        u.created_at AS user_created_at,
        u.is_deleted AS is_deleted_user,
        w.country, w.plan, w.firm_size_bucket, w.signup_date,
        u.user_id IS NULL AS is_missing_user,
        w.workspace_id IS NULL AS is_missing_workspace,
        e.created_at < u.created_at AS is_before_user_created_at,
        e.event_date < w.signup_date AS is_before_workspace_signup
    FROM stage_events e
    LEFT JOIN fb_counts f ON f.event_id = e.event_id
    LEFT JOIN stage_users u ON u.user_id = e.user_id
    LEFT JOIN stage_workspaces w ON w.workspace_id = e.workspace_id
),
anchor AS (
    SELECT max(event_date) AS d, CAST(date_trunc('week', max(event_date)) AS DATE) AS a FROM stage_events
),
windowed AS (
    SELECT e.*, anchor.d, anchor.a,
           e.week_start BETWEEN anchor.a - 21 AND anchor.a AS is_recent,
           e.week_start BETWEEN anchor.a - 49 AND anchor.a - 28 AS is_previous
    FROM enrich_events e, anchor
    WHERE e.week_start BETWEEN anchor.a - 49 AND anchor.a
),
module_weekly AS (
    SELECT
        week_start,
        week_start + 6 AS week_end,
        any_value(d) AS dataset_anchor_date,
        week_start + 6 <= any_value(d) AS is_calendar_complete_week,
        module_tag,
        count(*) AS event_count,
        CAST(sum(valid_feedback_count) AS BIGINT) AS valid_feedback_count,
        CAST(sum(positive_feedback_count) AS BIGINT) AS positive_feedback_count,
        CAST(sum(negative_feedback_count) AS BIGINT) AS negative_feedback_count,
        CAST(sum(critical_issue_count) AS BIGINT) AS critical_issue_count,
        CAST(sum(wrong_answer_count) AS BIGINT) AS wrong_answer_count,
        CAST(sum(hallucination_count) AS BIGINT) AS hallucination_count,
        count(response_latency_ms) AS valid_latency_count,
        count(*) FILTER (WHERE response_latency_ms <= 5000) AS latency_slo_event_count,
        (count(*) FILTER (WHERE valid_feedback_count > 0))::DOUBLE / count(*) AS feedback_coverage,
        sum(positive_feedback_count)::DOUBLE / nullif(sum(valid_feedback_count), 0) AS positive_feedback_rate,
        sum(negative_feedback_count)::DOUBLE / nullif(sum(valid_feedback_count), 0) AS negative_feedback_rate,
        sum(critical_issue_count)::DOUBLE / nullif(sum(valid_feedback_count), 0) AS critical_issue_rate,
        sum(wrong_answer_count)::DOUBLE / nullif(sum(valid_feedback_count), 0) AS wrong_answer_rate,
        sum(hallucination_count)::DOUBLE / nullif(sum(valid_feedback_count), 0) AS hallucination_rate,
        quantile_cont(response_latency_ms, 0.95)::DOUBLE AS p95_latency_ms,
        (count(*) FILTER (WHERE response_latency_ms <= 5000))::DOUBLE / nullif(count(response_latency_ms), 0) AS latency_slo_rate,
        avg(retrieved_chunks)::DOUBLE AS avg_retrieved_chunks,
        (count(*) FILTER (WHERE retrieved_chunks > 0))::DOUBLE / count(*) AS retrieval_coverage,
        (count(*) FILTER (WHERE is_cached))::DOUBLE / count(*) AS cached_share
    FROM windowed
    GROUP BY week_start, module_tag
),
quality_base AS (
    SELECT
        week_start,
        week_start + 6 AS week_end,
        any_value(d) AS dataset_anchor_date,
        week_start + 6 <= any_value(d) AS is_calendar_complete_week,
        count(*) AS event_count,
        CAST(sum(valid_feedback_count) AS BIGINT) AS valid_feedback_count,
        CAST(sum(positive_feedback_count) AS BIGINT) AS positive_feedback_count,
        CAST(sum(critical_issue_count) AS BIGINT) AS critical_issue_count,
        count(response_latency_ms) AS valid_latency_count,
        count(*) FILTER (WHERE response_latency_ms <= 5000) AS latency_slo_event_count,
        (count(*) FILTER (WHERE valid_feedback_count > 0))::DOUBLE / count(*) AS feedback_coverage,
        sum(positive_feedback_count)::DOUBLE / nullif(sum(valid_feedback_count), 0) AS positive_feedback_rate,
        1.0 - sum(critical_issue_count)::DOUBLE / nullif(sum(valid_feedback_count), 0) AS critical_issue_avoidance_rate,
        (count(*) FILTER (WHERE response_latency_ms <= 5000))::DOUBLE / nullif(count(response_latency_ms), 0) AS latency_slo_rate,
        (count(*) FILTER (WHERE retrieved_chunks > 0))::DOUBLE / count(*) AS retrieval_coverage
    FROM windowed
    GROUP BY week_start
),
quality_weekly AS (
    SELECT *,
        100.0 * (0.5 * positive_feedback_rate + 0.3 * critical_issue_avoidance_rate + 0.2 * latency_slo_rate) AS quality_score
    FROM quality_base
),
ws_periods AS (
    SELECT
        workspace_id,
        count(*) FILTER (WHERE is_recent) AS recent_event_count,
        count(*) FILTER (WHERE is_previous) AS previous_event_count,
        coalesce(sum(valid_feedback_count) FILTER (WHERE is_recent), 0) AS r_valid,
        coalesce(sum(valid_feedback_count) FILTER (WHERE is_previous), 0) AS p_valid,
        sum(positive_feedback_count) FILTER (WHERE is_recent) AS r_pos,
        sum(positive_feedback_count) FILTER (WHERE is_previous) AS p_pos,
        count(response_latency_ms) FILTER (WHERE is_recent) AS r_lat,
        count(response_latency_ms) FILTER (WHERE is_previous) AS p_lat,
        count(*) FILTER (WHERE is_recent AND response_latency_ms <= 5000) AS r_slo,
        count(*) FILTER (WHERE is_previous AND response_latency_ms <= 5000) AS p_slo
    FROM windowed
    GROUP BY workspace_id
),
ws_totals AS (
    SELECT sum(recent_event_count) AS r_total, sum(previous_event_count) AS p_total FROM ws_periods
),
ws_rates AS (
    SELECT
        w.workspace_id, w.country, w.plan, w.firm_size_bucket, w.signup_date,
        anchor.d AS dataset_anchor_date,
        anchor.a - 49 AS previous_period_start,
        anchor.a - 22 AS previous_period_end,
        anchor.a - 21 AS recent_period_start,
        anchor.a + 6 AS recent_period_end,
        coalesce(p.recent_event_count, 0) AS recent_event_count,
        coalesce(p.previous_event_count, 0) AS previous_event_count,
        CAST(coalesce(p.r_valid, 0) AS BIGINT) AS recent_valid_feedback_count,
        CAST(coalesce(p.p_valid, 0) AS BIGINT) AS previous_valid_feedback_count,
        p.r_pos::DOUBLE / nullif(coalesce(p.r_valid, 0), 0) AS recent_positive_feedback_rate,
        p.p_pos::DOUBLE / nullif(coalesce(p.p_valid, 0), 0) AS previous_positive_feedback_rate,
        p.r_slo::DOUBLE / nullif(p.r_lat, 0) AS recent_latency_slo_rate,
        p.p_slo::DOUBLE / nullif(p.p_lat, 0) AS previous_latency_slo_rate,
        coalesce(p.recent_event_count, 0)::DOUBLE / nullif(t.r_total, 0) AS recent_platform_activity_share,
        coalesce(p.previous_event_count, 0)::DOUBLE / nullif(t.p_total, 0) AS previous_platform_activity_share,
        t.r_total, t.p_total
    FROM stage_workspaces w
    CROSS JOIN anchor
    CROSS JOIN ws_totals t
    LEFT JOIN ws_periods p ON p.workspace_id = w.workspace_id
),
ws_components AS (
    SELECT *,
        CASE WHEN recent_positive_feedback_rate IS NOT NULL AND previous_positive_feedback_rate IS NOT NULL
             THEN greatest(0.0, previous_positive_feedback_rate - recent_positive_feedback_rate) END AS satisfaction_deterioration,
        CASE WHEN recent_latency_slo_rate IS NOT NULL AND previous_latency_slo_rate IS NOT NULL
             THEN greatest(0.0, previous_latency_slo_rate - recent_latency_slo_rate) END AS performance_deterioration,
        CASE WHEN previous_event_count > 0 AND p_total > 0 AND r_total > 0
             THEN greatest(0.0, 1.0 - recent_platform_activity_share / previous_platform_activity_share) END
             AS relative_engagement_deterioration
    FROM ws_rates
),
workspace_health AS (
    SELECT
        workspace_id, country, plan, firm_size_bucket, signup_date, dataset_anchor_date,
        previous_period_start, previous_period_end, recent_period_start, recent_period_end,
        recent_event_count, previous_event_count, recent_valid_feedback_count, previous_valid_feedback_count,
        recent_positive_feedback_rate, previous_positive_feedback_rate,
        recent_latency_slo_rate, previous_latency_slo_rate,
        recent_platform_activity_share, previous_platform_activity_share,
        satisfaction_deterioration, performance_deterioration, relative_engagement_deterioration,
        CASE WHEN satisfaction_deterioration IS NOT NULL AND performance_deterioration IS NOT NULL
                  AND relative_engagement_deterioration IS NOT NULL
             THEN 100.0 * (0.5 * satisfaction_deterioration + 0.3 * performance_deterioration
                           + 0.2 * relative_engagement_deterioration) END AS risk_score,
        CASE WHEN recent_event_count >= 30 AND previous_event_count >= 30
                  AND recent_valid_feedback_count >= 10 AND previous_valid_feedback_count >= 10 THEN 'high'
             WHEN recent_event_count >= 10 AND previous_event_count >= 10
                  AND recent_valid_feedback_count >= 3 AND previous_valid_feedback_count >= 3 THEN 'medium'
             ELSE 'low' END AS risk_confidence,
        CAST((satisfaction_deterioration IS NOT NULL)::INT + (performance_deterioration IS NOT NULL)::INT
             + (relative_engagement_deterioration IS NOT NULL)::INT AS INTEGER) AS available_risk_components
    FROM ws_components
)
