"""Structured Streaming jobs over the change streams."""
