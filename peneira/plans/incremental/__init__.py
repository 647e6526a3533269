"""Jobs that update tables with incremental merges instead of a daily full refresh."""
