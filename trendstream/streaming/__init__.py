"""Structured Streaming forms of the counting, ranking, feed and expiry jobs."""
