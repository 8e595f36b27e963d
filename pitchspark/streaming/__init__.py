"""Structured Streaming jobs over the pitch delivery feed."""
