"""Structured Streaming jobs over the landed event and order streams."""
