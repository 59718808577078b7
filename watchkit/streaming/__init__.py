"""Structured Streaming versions of the running counts and upserts."""
