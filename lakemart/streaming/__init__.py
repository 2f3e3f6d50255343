"""Structured Streaming jobs over topic streams."""
