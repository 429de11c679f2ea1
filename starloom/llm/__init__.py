"""Preparing text for model training: tokens, filters, duplicates, search and packing."""
