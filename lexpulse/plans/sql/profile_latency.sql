SELECT
    count(*) FILTER (WHERE response_latency_ms_raw = 900000) AS valid_900_second_events,
    CAST(median(response_latency_ms_raw) FILTER (WHERE is_cached) AS DOUBLE) AS cached_median_ms,
    CAST(median(response_latency_ms_raw) FILTER (WHERE NOT is_cached) AS DOUBLE) AS non_cached_median_ms
FROM stage_events WHERE response_latency_ms_raw >= 0
