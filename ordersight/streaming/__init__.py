"""Structured Streaming jobs over arriving order rows."""
