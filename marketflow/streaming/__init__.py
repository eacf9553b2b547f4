"""Structured Streaming jobs over the bar and tick topics."""
