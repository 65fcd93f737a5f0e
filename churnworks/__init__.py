"""Spark jobs for customer churn, from raw file ingestion to features, scores and reports."""

__version__ = "0.1.0"
