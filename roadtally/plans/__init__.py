"""Batch jobs and reports over stored messages, sends, commits and launches."""
