"""Continuous ingestion of archives as they land."""
