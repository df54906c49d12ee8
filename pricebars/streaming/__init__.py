"""Structured Streaming jobs over landed vendor responses."""
