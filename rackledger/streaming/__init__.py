"""Structured Streaming jobs that update tables incrementally as files arrive.

Revisions and late data arrive weeks after their event time and must still be counted, so no job sets a watermark.
Row-level state is kept in Parquet tables partitioned by day instead of in the state store, and a batch reads and
rewrites only the affected partitions. Updates record the batch id, so replaying a batch after a restart is idempotent.
"""
