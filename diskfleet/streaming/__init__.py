"""Structured Streaming jobs over continuously delivered drive records."""
