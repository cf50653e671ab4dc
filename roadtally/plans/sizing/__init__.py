"""Capacity planning: evaluate batch intervals and retention periods against the stored traffic."""
