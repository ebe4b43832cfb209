"""Structured Streaming jobs that keep keyed tables and rollups current."""
