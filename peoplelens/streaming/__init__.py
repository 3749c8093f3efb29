"""Structured Streaming jobs over arriving case rows and API responses."""
