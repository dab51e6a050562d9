"""Scheduled batch jobs. Each reads its sources, applies operators and writes the result."""
