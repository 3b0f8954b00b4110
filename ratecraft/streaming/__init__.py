"""Structured Streaming jobs: request scoring, de-duplication, windows, landing ingest."""
