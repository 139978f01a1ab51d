"""Structured Streaming jobs over landed trade files."""
