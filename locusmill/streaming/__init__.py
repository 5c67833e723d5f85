"""Structured Streaming jobs that incrementally update tables while a study runs."""
