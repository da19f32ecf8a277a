"""Structured Streaming jobs that read Parquet files from landing directories.

Late data must never be dropped, so a watermark cannot be used to bound a state store. Instead, each job keeps its
state in stored tables, and a micro-batch reads only the partitions it affects. Every table records its last committed
batch ID, which makes writes idempotent when Spark retries a batch after a failure.
"""
