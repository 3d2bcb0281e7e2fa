"""Readers for the topic, the history export and the two lookups."""
