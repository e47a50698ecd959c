"""Structured Streaming jobs: the ingest and the running monitors."""
