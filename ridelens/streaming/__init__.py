"""Structured Streaming jobs that incrementally update result tables as files arrive.

Vehicles upload hours or weeks late and no row may be dropped, which rules out watermarks. Without
them Spark's state store would grow unbounded, so state is kept in partitioned tables instead. Each
micro-batch atomically commits only its changed rows along with its batch number, so results are
independent of batch boundaries, arrival order and restarts.

Each job monitors ``<source>/<table>.parquet``, writes its tables and checkpoint under ``output``,
and returns the stored result when the stream ends. Rerun it with the same ``output`` to resume.
"""
