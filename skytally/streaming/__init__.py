"""Continuous ingest and live views with Structured Streaming."""
