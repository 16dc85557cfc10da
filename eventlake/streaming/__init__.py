"""Structured Streaming jobs.

``stream_*`` functions transform streaming DataFrames. ``start_*`` functions take ``(spark, data_dir, run)`` and
start a job that runs continuously or processes one backlog, depending on its ``StreamRun``. The ``*_stream``
queries replay a stored table as one backlog in a new directory and return the written output.
"""
