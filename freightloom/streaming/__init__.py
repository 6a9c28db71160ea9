"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Duplicates and corrections can arrive arbitrarily late and must all be processed, so a watermark
cannot bound the state. State is therefore kept in narrow Parquet tables, published atomically
with each batch's output, rather than in the executors' state stores.
"""
