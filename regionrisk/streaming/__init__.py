"""Structured Streaming jobs: incremental signal ingest and streaming article topic counts."""
