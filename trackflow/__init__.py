"""trackflow: a Spark-native pipeline for captured music-playlist snapshots.

Raw playlist snapshots (one nested document per capture) are flattened into
songs, albums and artists tables, deduplicated either within each snapshot or
across a whole batch, date-normalised, written as CSV or partitioned Parquet,
quality-checked and loaded incrementally into catalog tables.  Everything is
expressed with DataFrames, Spark SQL functions and Structured Streaming.
"""

__version__ = "0.1.0"
