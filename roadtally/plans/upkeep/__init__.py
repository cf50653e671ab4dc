"""Maintenance jobs that backfill, correct, repair and compact count tables."""
