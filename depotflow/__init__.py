"""Spark jobs that load warehouse item states from messages and uploads into logs and data marts."""

__version__ = "0.1.0"
