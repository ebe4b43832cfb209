"""DataFrame operators: merges, rollups, analytics, windows, features, models."""
