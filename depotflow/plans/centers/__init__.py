"""Reports and models for sorting center operations."""
