"""File-based tables with atomic overwrites and updates."""
