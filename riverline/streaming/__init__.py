"""Structured Streaming forms of the ingest and dashboard jobs."""
