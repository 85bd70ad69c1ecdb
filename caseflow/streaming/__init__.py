"""Structured Streaming jobs that incrementally update stored tables with exactly-once semantics."""
