"""Reusable DataFrame operators: keyed deduplication, surrogate keys, top-k, joins, graphs."""
