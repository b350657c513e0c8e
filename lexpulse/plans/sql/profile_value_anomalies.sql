SELECT
    (SELECT count(*) FROM stage_feedback WHERE thumbs_raw IS NULL OR thumbs_raw NOT IN (-1, 1)) AS invalid_thumbs,
    (SELECT count(*) FROM stage_events WHERE response_latency_ms_raw < 0) AS negative_latency,
    (SELECT count(*) FROM stage_events WHERE retrieved_chunks = 0) AS zero_retrieved_chunks,
    (SELECT count(*) FROM workspaces WHERE country IS NULL OR trim(country, ' ') = '') AS missing_country
