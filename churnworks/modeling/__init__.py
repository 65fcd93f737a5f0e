"""Churn model training, registry, scoring and monitoring."""
