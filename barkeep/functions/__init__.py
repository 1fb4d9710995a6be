"""Column expressions: time buckets, interval widths and payload parsing."""
