"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Rows can arrive weeks late or be dated a year ahead, and none may be dropped, which rules out watermarks.
Without a watermark, Spark's state store would grow unbounded. These jobs therefore keep their
state in date-partitioned tables, and each micro-batch reads only the partitions it affects.
Spark replays an interrupted micro-batch on restart, so batch processing is idempotent.
"""
