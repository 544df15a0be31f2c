"""Structured Streaming jobs that update tables incrementally and can be stopped at any time."""
