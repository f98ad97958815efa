"""contrail: Spark-native processing of aircraft position reports.

Ingests poll responses of a surveillance feed (batch or Structured Streaming),
validates and deduplicates reports, derives per-aircraft rates, cuts tracks
into continuous segments, emits sliding windows for sequence models, prepares
scaled train and test sets and profiles data quality.  Every operator is a
``DataFrame -> DataFrame`` function that composes with ``DataFrame.transform``.
"""

__version__ = "0.1.0"
