"""Structured Streaming jobs over the rating change feed."""
