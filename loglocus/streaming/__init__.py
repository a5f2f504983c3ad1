"""Structured Streaming jobs that update their results incrementally."""
