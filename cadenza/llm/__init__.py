"""Operators for preparing training text: filters, deduplication, extraction, search and packing."""
