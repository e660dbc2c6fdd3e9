"""Structured Streaming versions of the posting jobs."""
