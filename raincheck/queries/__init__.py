"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` holds the input tables as ``<name>.parquet`` and is never written to. A query that
runs a job does so in a new scratch warehouse under the session's shared checkpoint directory, and
returns the job's stored output. Dates and timestamps are keyword arguments, with defaults from ``period``.
"""
