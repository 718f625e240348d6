"""Warehouse plans: build enrollment bouts from raw snapshots, then the term and degree tables from bouts."""
