"""Jobs that migrate or delete stored messages."""
