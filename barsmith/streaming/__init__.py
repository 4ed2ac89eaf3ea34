"""Structured Streaming jobs that update stored tables and handle arbitrarily late trades."""
