"""Structured Streaming jobs over arriving log files and the ratings feed."""
