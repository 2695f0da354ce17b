"""Structured Streaming jobs that ingest feed files as they land."""
