"""Batch jobs, incremental loads and reports over the raw tables.

A *query* is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that persist data
write to a new directory under ``spark.checkpoint.dir``. The corresponding ``run_*`` and ``load_*`` functions
take the output location as an argument and are the entry points for a scheduler.
"""
