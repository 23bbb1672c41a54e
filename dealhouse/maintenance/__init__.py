"""Detect and repair issues left by insert-only loads: stale deals, unresolved foreign keys and duplicates."""
