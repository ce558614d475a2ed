"""Structured Streaming jobs: continuous mapping, first-arrival deduplication, running counts."""
