"""Reports over the count records on the output topics."""
