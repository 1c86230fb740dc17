"""Operators for preparing text corpora: quality, duplicates, privacy, tokens and packing."""
