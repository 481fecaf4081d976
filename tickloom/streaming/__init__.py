"""Structured Streaming jobs: ingestion and the live views built on it."""
