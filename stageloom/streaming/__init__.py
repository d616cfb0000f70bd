"""Structured Streaming jobs that incrementally process raw tables as new load files arrive."""
