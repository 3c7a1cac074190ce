"""Structured Streaming jobs over landing song files."""
