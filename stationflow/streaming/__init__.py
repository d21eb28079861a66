"""Structured Streaming jobs that incrementally update tables as files arrive.

Observations can arrive weeks late and must not be dropped, so no job here sets a watermark. Small
state is kept in Spark's state store. State that grows with the data is kept in partitioned
tables, and each micro-batch reads only the affected partitions.
"""
