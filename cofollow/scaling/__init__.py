"""Utilities for balancing work across tasks when the data is skewed towards a few hot keys."""
