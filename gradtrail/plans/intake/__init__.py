"""Ingest registry deliveries: load detail files, name reports and validate raw snapshots."""
