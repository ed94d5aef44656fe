"""Structured Streaming jobs over arriving status events and scorer replies."""
