"""Structured Streaming jobs that incrementally update stored tables as product views arrive."""
