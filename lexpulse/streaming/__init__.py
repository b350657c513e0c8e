"""Incremental ingestion: Structured Streaming jobs and daily merges into stored tables."""
