"""Structured Streaming jobs that incrementally update tables as files arrive.

Late rows are never dropped, so watermarks cannot be used to expire state. Running aggregates are bounded by
the number of dates, products or locations, and are kept in Spark's state store or in a small table. Unbounded
state, such as every line seen so far, is kept in Parquet tables, where it uses storage rather than
executor memory.
"""
