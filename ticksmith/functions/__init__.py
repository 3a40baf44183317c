"""Column-expression helpers: time buckets, metric names, numeric rules."""
