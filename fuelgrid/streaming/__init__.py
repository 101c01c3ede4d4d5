"""Structured Streaming jobs over snapshot rows arriving as files."""
