"""Structured Streaming jobs: queue to lake, windows, dedup and quarantines."""
