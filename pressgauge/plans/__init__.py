"""Named queries: each is a function of `(spark, data_dir)` that returns a DataFrame.

`data_dir` holds the input tables as `<name>.parquet` and is read-only. A query that runs a job
gives it an isolated store and output paths under the session's shared directory, and returns the
job's output. Each module's `<module>_sql` counterpart holds equivalent DuckDB SQL for the tests.
"""
