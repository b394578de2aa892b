"""Operators for preparing text corpora: filtering, deduplication, packing,
tokenising, scoring and archive derivatives."""
