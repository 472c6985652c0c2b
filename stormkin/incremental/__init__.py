"""Incrementally updated tables. Each batch is idempotent and applied in a single commit."""
