"""Structured Streaming versions of the incremental review, tip and check-in jobs."""
