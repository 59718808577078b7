"""Operators for preparing text corpora: packing, deduplication, search, scoring and filtering."""
