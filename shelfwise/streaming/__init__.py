"""Structured Streaming jobs over arriving store sales rows."""
