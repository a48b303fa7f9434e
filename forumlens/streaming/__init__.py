"""Structured Streaming jobs: the collector, ingestion, live reports and change feeds."""
