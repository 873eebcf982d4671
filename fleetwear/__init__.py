"""Equipment-health analytics for engine fleets, built as Spark DataFrame and Structured Streaming jobs.

From per-engine sensor histories the library validates and de-duplicates readings, labels remaining
useful life, builds lag, rolling and trend features, trains MLlib models for remaining life and
near-term failure, scores anomaly windows, decides alerts, and reports on the scoring service.
"""

__version__ = "0.1.0"
