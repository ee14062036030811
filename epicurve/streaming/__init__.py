"""Structured Streaming jobs over the case-report feed."""
