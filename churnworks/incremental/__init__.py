"""Incrementally maintained tables that write only the rows affected by each batch.

Each table provides `apply` and `read`. `apply` is idempotent per batch name, so an interrupted job
can safely be rerun.
"""
