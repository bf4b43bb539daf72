"""The data mart of daily exports, and the jobs that load it into the reporting table."""
