"""Named jobs: each takes (spark, base folder) and returns a DataFrame."""
