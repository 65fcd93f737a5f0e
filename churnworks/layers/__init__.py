"""Medallion layers: bronze (raw), silver (cleaned and typed) and gold (features)."""
