"""Upload ingestion and table maintenance for the stage and current layers."""
