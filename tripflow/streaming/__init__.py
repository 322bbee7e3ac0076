"""Structured Streaming jobs over the raw layer."""
