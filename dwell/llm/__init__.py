"""Operators for preparing training text: language, duplicates, privacy, contamination, packing."""
