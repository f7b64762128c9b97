"""Structured Streaming forms of the flight jobs."""
