"""Incremental, restartable ingest of landed runs with Structured Streaming."""
