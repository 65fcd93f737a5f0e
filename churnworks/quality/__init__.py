"""Data quality checks, quarantine tables, file audits and monitors."""
