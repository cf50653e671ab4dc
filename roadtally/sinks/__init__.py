"""Sinks: restart-safe Parquet tables, topics and the console."""
