"""Batch jobs, organized into one package per domain.

In each package, `queries` runs the jobs against a directory of input tables, and `sql` defines
the equivalent DuckDB reference queries used by the tests.
"""
