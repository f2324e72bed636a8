"""Structured Streaming jobs that keep the store and its derived tables current."""
