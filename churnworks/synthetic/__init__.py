"""Synthetic customers, orders and events for demos, load tests and development without PII."""
