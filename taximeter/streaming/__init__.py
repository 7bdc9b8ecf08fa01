"""Structured Streaming jobs over landed trip records."""
