"""Completeness, skew and rate limits of the input partitions."""
