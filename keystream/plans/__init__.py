"""Named jobs over the landed tables. Each takes (spark, base folder) and returns a DataFrame."""
