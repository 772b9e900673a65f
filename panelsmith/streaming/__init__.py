"""Structured Streaming jobs that keep built tables current."""
