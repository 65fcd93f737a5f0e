"""Data sources and storage: folders, tables, landing zone files and demo data."""
