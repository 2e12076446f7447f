"""Structured Streaming jobs for the new-loan and performance record feeds."""
