"""Readers for extracts, allow-lists and precomputed matrices."""
