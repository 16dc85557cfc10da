"""Task-local, array-backed data structures built over a bounded subset of rows."""
