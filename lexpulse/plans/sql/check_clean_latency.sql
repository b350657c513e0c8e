SELECT event_id, response_latency_ms FROM enrich_events WHERE response_latency_ms < 0
