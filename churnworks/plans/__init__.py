"""Scheduled pipelines: the table build and the end-to-end workflow from landing to predictions."""
