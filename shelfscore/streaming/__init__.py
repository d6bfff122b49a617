"""Structured Streaming jobs that incrementally update tables as order files arrive."""
