"""Structured Streaming jobs that resume after a stop or crash without data loss or duplicates.

`queries` runs the jobs over a folder of input tables, and `sql` provides the equivalent DuckDB
queries that the tests use as a reference.
"""
