"""Streaming jobs that incrementally update tables as files arrive.

These jobs never drop late data, so they cannot use watermarks to bound state. Instead, state is
partitioned by period, series or key, either in tables or in the state store, and each micro-batch
reads only the partitions it affects. Batches are idempotent and can be replayed after a failure.
"""
