"""Column functions: JSON scores, time buckets and text rendering."""
