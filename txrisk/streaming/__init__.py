"""Structured Streaming jobs: incremental ingest, streaming decisions and customer state."""
