SELECT
    CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date,
    count(*) AS rows_received,
    count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(created_at) > 3600000000) AS late_rows,
    count(*) FILTER (WHERE created_at IS NULL) AS untimed_rows,
    max(trunc((epoch_us(ingested_at) - epoch_us(created_at)) / 1000000.0))::BIGINT AS max_lag_seconds,
    count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(created_at) > 604800000000) AS stale_rows
FROM answer_events
GROUP BY 1
