"""Structured Streaming jobs over arriving rating files."""
