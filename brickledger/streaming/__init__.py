"""Structured Streaming jobs.

The ``start_*`` functions take a streaming DataFrame from any source and return running queries.
Functions taking ``(spark, data_dir)`` replay a stored table through a job and return the result.
"""
