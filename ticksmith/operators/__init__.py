"""DataFrame-to-DataFrame operators: bars, gap fill, indicators, multi-series
alignment, sequences and snapshots, features and the anomaly model."""
