"""Structured Streaming jobs over the update feed."""
