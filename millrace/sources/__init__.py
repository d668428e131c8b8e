"""Typed readers and ingest jobs for raw line tables."""
