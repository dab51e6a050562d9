"""Reports on activity, broadcasts, follows, levels and recommendation lists."""
