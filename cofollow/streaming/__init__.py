"""Streaming jobs that incrementally update tables as messages and log files arrive."""
