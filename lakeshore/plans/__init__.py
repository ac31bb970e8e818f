"""Jobs over the lake's tables; each takes (spark, root) and returns a DataFrame."""
