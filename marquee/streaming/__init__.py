"""Incremental (Structured Streaming) versions of the ingest and scoring jobs."""
