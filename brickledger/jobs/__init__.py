"""Batch jobs that publish tables, exports and result files.

Each job takes its inputs and targets as arguments. Functions that take ``(spark, data_dir)`` run a
job on the tables in a data directory, write to a scratch directory, and return the job's result.
"""
