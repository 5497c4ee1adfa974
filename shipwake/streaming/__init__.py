"""Structured Streaming jobs over the raw topic (or a replay of it)."""
