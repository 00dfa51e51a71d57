"""Structured Streaming jobs.

Each ``start_*`` function takes its input stream, its outputs and a :class:`~.runner.StreamRun`,
and returns the running query. The report functions that take ``(spark, data_dir)`` run a job over
all available data in a dataset and return its output.

Aggregates with low-cardinality keys, such as route or carrier and day, use Spark's state store.
Those keyed by flight, or by airport and hour, use a table partitioned by time period. This keeps
the state small without having to drop late messages.
"""
