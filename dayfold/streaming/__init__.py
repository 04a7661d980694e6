"""Structured Streaming jobs over landed member files."""
