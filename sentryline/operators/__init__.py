"""Reusable DataFrame operators: dedup, top-k, windows, lookups, ordering, sampling."""
