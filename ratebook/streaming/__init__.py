"""Structured Streaming jobs that incrementally update tables as new input files arrive."""
