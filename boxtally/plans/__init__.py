"""Batch jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

A job that stores its output also takes a ``warehouse``; without one it writes to a new scratch
namespace. The ``*_sql`` modules hold equivalent DuckDB reference queries, which the tests use to
verify the job output.
"""
