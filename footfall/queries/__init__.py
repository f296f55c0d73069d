"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

A query that wraps a job runs it in a new directory under `spark.checkpoint.dir` and returns the
job's output. A streaming job replays the whole table with a watermark delay large enough for the
out-of-order events in the feeds, and is then finalized so that every window closes.

Most queries have a matching `_SQL` constant: a reference implementation in plain DuckDB SQL that
is not designed to scale. It documents the query, and the tests compare the two results.
"""
