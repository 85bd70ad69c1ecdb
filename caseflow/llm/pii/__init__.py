"""Detect and redact PII and secrets using only built-in Spark functions."""
