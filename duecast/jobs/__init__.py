"""Scheduled jobs. Each reads from a `Lake`, writes to a `Warehouse`, and is idempotent."""
