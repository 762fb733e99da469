"""Batch jobs, organized into one package per domain.

In each package, the transformation modules take and return DataFrames, `queries` runs them on a table directory,
and `sql` provides equivalent DuckDB queries to validate the results independently.
"""
