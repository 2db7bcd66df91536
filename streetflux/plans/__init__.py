"""Batch jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory in the session's shared directory.
"""
