"""Whole-graph algorithms implemented as joins and aggregations over edges."""
