"""Structured Streaming jobs over event files as they arrive."""
