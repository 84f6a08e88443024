"""Structured Streaming jobs that incrementally update tables from live feeds.

Quotes can arrive more than a year late and must never be dropped, so watermarks can't be used to evict
state. Unbounded state is therefore stored in partitioned tables, and each micro-batch rewrites only
the affected partitions. Spark's state store holds only state whose size is bounded by the date range.
"""
