"""Structured Streaming jobs that incrementally update tables as input files arrive.

Trips can arrive days late and must never be dropped, so no job sets a watermark. State that would
grow with the row count is kept in partitioned Parquet instead of the state store, and each micro-batch
reads only the affected partitions.
"""
