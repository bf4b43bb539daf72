"""Data quality: metrics on the centres' reports, and cross-table consistency checks."""
