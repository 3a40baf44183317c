"""Structured Streaming jobs: event time, archiving, bars, gap fill, trailing
metrics, weighted indexes and anomaly scoring on unbounded input."""
