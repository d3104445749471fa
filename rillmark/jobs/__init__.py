"""Built-in jobs, grouped by domain.

A ``start_*`` function takes its input stream, sinks and settings, and starts the job. Functions
that take ``(spark, data_dir)`` run a job over a directory of stored tables and return its result.
Each domain's ``sql`` module defines the equivalent DuckDB reference queries for the tests.
"""
