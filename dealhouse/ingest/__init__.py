"""Ingestion of delivered extracts into the staging log, with data quality checks on both."""
