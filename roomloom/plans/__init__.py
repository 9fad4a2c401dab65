"""Batch jobs.

A job takes ``(spark, data_dir)``, where ``data_dir`` holds the input tables, and returns its
result as a DataFrame. Jobs that persist tables or files also take an ``output`` folder, which
defaults to a new folder under ``spark.checkpoint.dir``.
"""
