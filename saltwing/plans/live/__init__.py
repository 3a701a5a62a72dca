"""Streaming jobs that replay archived lines and change records."""
