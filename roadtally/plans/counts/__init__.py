"""Batch jobs that count names in stored messages."""
