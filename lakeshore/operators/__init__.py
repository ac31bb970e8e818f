"""DataFrame transforms that take column names as parameters."""
