"""Batch jobs.

Each job is a function that takes ``(spark, data_dir)`` and returns its main result. Jobs that write
output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The
underlying transformations take and return DataFrames, so they can be used with any source.
"""
