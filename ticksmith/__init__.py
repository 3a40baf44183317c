"""ticksmith: keyed, event-timed time-series metrics on Apache Spark.

Ticks become points, points become bars, bars get trailing-frame indicators
(moving averages, deviation, Bollinger bands, RSI, log return, VWAP), series
combine into composites and weighted indexes, and metric rows feed fixed-length
model windows scored by a linear reconstructor.  Every step is a DataFrame
transformation, batch or Structured Streaming.
"""

__version__ = "0.1.0"
