"""Structured Streaming building blocks for the review jobs."""
