"""Models trained with Spark ML. Each is persisted, reloaded for scoring and evaluated on a holdout set."""
