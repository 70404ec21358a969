"""Predefined queries over a data directory. Each is a function ``(spark, data_dir) -> DataFrame``.

Queries compose the library's operators and jobs with the retail chain's default parameters and
return monetary values as doubles. Those that run a job write its tables to a new path under the
shared scratch directory. Most have an equivalent DuckDB statement that the tests use as a reference.
"""
