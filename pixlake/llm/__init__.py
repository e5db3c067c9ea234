"""Operators for preparing training text: deduplication, filtering, formatting, search and tokens."""
